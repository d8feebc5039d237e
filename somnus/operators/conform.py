"""Validation of landing rows against a raw table's declared rules.

Rules: listed columns must not be null, and bounded text columns must not be
longer than their limit in characters.  ``violations`` lists every broken
rule per row; ``row_violates`` is the per-row flag used to fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from somnus.schemas import RawTable

VIOLATION_TYPE = "struct<column_name:string,rule:string,length:bigint>"


def _checks(table: RawTable, columns) -> list:
    checks = []
    present = set(columns)
    for name, _ in table.columns:
        if name not in present:
            continue
        if name in table.not_null:
            checks.append((name, "not_null", F.col(name).isNull(), F.lit(None).cast("long")))
        if name in table.max_length:
            length = F.length(F.col(name)).cast("long")
            checks.append((name, "max_length", F.coalesce(length > table.max_length[name],
                                                          F.lit(False)), length))
    return checks


def row_violates(table: RawTable, columns) -> Column:
    flags = [cond for _, _, cond, _ in _checks(table, columns)]
    out = F.lit(False)
    for cond in flags:
        out = out | cond
    return out


def violations(df: DataFrame, table: RawTable, table_name: str | None = None) -> DataFrame:
    """One row per broken rule per input row, repeats reported once per copy."""
    items = [F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
                                   length.alias("length")))
             for name, rule, cond, length in _checks(table, df.columns)]
    found = F.filter(F.array(*items), lambda v: v.isNotNull())
    return (df.where(row_violates(table, df.columns))
            .select(F.lit(table_name or table.name).alias("table_name"),
                    F.col(table.id_column).cast("string").alias("record_id"),
                    F.explode(found).alias("v"))
            .select("table_name", "record_id", "v.column_name", "v.rule", "v.length"))
