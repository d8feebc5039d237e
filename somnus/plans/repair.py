"""Bringing back delivered rows that the load rule lost.

A load only takes rows above the mark of earlier loads, so late rows, rows without
a mark and the good rows of a refused delivery never reach the raw tables.  The
repair compares what was delivered with what is stored and appends the rest.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, functions as F

from somnus import schemas
from somnus.operators.sinks import append_rows
from somnus.plans.loads import REPAIR, Warehouse, _entry, record
from somnus.plans.raw import DEFAULT_RUN_TS, _typed_columns, load_failure
from somnus.session import stored


def _row_key(columns) -> list:
    """Two hashes of a row in which nulls count as values."""
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("_k1"), F.xxhash64(F.lit(1), *reversed(parts)).alias("_k2")]


def missing_rows(raw: DataFrame, landing: DataFrame, table: schemas.RawTable) -> DataFrame:
    """The valid landing rows that ``raw`` lacks, as they would be stored; of equal rows the earliest delivery's.

    Only hashes of rows are shuffled to find them; contents follow for those found.
    """
    names = [name for name, _ in table.stored_columns]
    valid = landing.where(~load_failure(table, landing.columns)).select(
        *_typed_columns(table), F.col(schemas.DELIVERY_COLUMN).alias(table.stamp_column))
    keyed = valid.select("*", *_row_key(names))
    known = raw.select(*_row_key(names)).distinct()
    wanted = (keyed.groupBy("_k1", "_k2").agg(F.min(table.stamp_column).alias("_first"))
              .join(known, ["_k1", "_k2"], "left_anti"))
    return (keyed.join(wanted, ["_k1", "_k2"]).where(F.col(table.stamp_column).eqNullSafe(F.col("_first")))
            .dropDuplicates(["_k1", "_k2"]).select(*names, table.stamp_column))


def invalid_rows(landing: DataFrame, table: schemas.RawTable) -> DataFrame:
    """The different landing rows that break a rule of their own, without delivery time and dropped columns."""
    kept = [name for name, _ in table.columns if name not in table.dropped]
    return landing.where(load_failure(table, landing.columns)).select(*kept).distinct()


def backfill_late_rows(warehouse: Warehouse, landings: dict, files: dict, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append every delivered row that the raw tables lack; one row of figures per source.

    Rows that can't be stored replace the source's quarantine table.  Nothing
    stored is changed, and a second run appends nothing.
    """
    spark, figures, entries = warehouse.spark, [], []
    for name, landing in landings.items():
        table = schemas.BY_NAME[name]
        raw = warehouse.read_raw(table)
        before = raw.count()
        missing = stored(missing_rows(raw, landing, table), f"missing-{name}")
        appended = append_rows(missing, warehouse.raw_path(name), f"{uuid4().hex}{REPAIR}")
        refused = warehouse.quarantine(name).replace(invalid_rows(landing, table), skip_empty=False)
        figures.append((name, before, appended, refused, before + appended))
        entries.append(_entry(spark, name, files[name], appended, run_ts, "success"))
    record(warehouse, entries)
    return spark.createDataFrame(figures, "source_name string, rows_before long, rows_appended long, "
                                          "rows_quarantined long, rows_after long")
