"""Views of how the incremental sources arrive: marks, repeats and late rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from somnus import schemas
from somnus.operators.incremental import high_water_mark
from somnus.plans.raw import delivery_outcomes, replay_incremental


def high_water_marks(landings: dict) -> DataFrame:
    """One row per incremental source: the largest value of its mark column."""
    parts = [high_water_mark(landings[t.name], t.mark_column)
             .select(F.lit(t.name).alias("source_name"), F.col("mark").cast("timestamp_ntz"))
             for t in schemas.INCREMENTAL_SOURCES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_deliveries(landings: dict) -> DataFrame:
    """Groups of rows identical in every column but the delivery time.

    Grouping treats nulls as equal and NaN as equal to NaN.
    """
    parts = []
    for t in schemas.INCREMENTAL_SOURCES:
        df = landings[t.name]
        content = [c for c in df.columns if c != schemas.DELIVERY_COLUMN]
        rec = schemas.DELIVERY_COLUMN
        parts.append(
            df.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(rec).alias("deliveries"),
                 F.min(rec).alias("first_received_at"), F.max(rec).alias("last_received_at"))
            .where(F.col("copies") > 1)
            .select(F.lit(t.name).alias("source_name"),
                    F.col(content[0]).cast("string").alias("record_id"), "copies", "deliveries",
                    "first_received_at", "last_received_at"))
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(landings: dict) -> DataFrame:
    """Per source and delivery, the rows the strict incremental rule drops."""
    parts = []
    for t in schemas.INCREMENTAL_SOURCES:
        replayed = replay_incremental(landings[t.name], t)
        dropped = ~F.col("_kept")
        value = F.col(t.mark_column)
        lateness = F.timestamp_diff("HOUR", value, F.col("_mark_in_force"))
        per = (replayed.groupBy(schemas.DELIVERY_COLUMN)
               .agg(F.count(F.lit(1)).alias("rows_received"),
                    F.count_if(F.col("_kept")).alias("rows_kept"),
                    F.count_if(dropped).alias("rows_dropped"),
                    F.count_if(dropped & value.isNull()).alias("dropped_null_mark"),
                    F.max(F.when(dropped & value.isNotNull(), lateness)).cast("long")
                    .alias("max_lateness_hours")))
        parts.append(per.where(F.col("rows_dropped") > 0)
                     .select(F.lit(t.name).alias("source_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def delivery_audit(replayed: DataFrame, source_name: str, file_name) -> DataFrame:
    """Audit rows (without log_id) for every delivery of one replayed source."""
    out = delivery_outcomes(replayed)
    return out.select(
        F.lit(source_name).alias("source_name"), file_name.alias("file_name"),
        F.when(F.col("failed"), F.lit(0)).otherwise(F.col("rows_kept")).cast("long")
        .alias("rows_ingested"),
        F.col(schemas.DELIVERY_COLUMN).alias("ingested_at"),
        F.when(F.col("failed"), "failed").otherwise("success").alias("status"),
        F.when(F.col("failed"), F.lit("delivery breaks a not-null, length or time-format rule"))
        .alias("error_message"))
