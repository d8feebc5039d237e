"""How the columns of delivered sources change from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from somnus import schemas
from somnus.functions.dates import month_start

CODED_COLUMNS = ("gender", "clinic_id", "appointment_type", "study_type", "note_type", "status")


def source_drift(landing: DataFrame, name: str) -> DataFrame:
    """Rows and nulls of every column and month; for coded columns also new values and the shift of their shares.

    ``distance`` is half the sum of all changes of a value's share since the
    latest earlier month with rows: 0 for equal shares, 1 for no common value.
    """
    columns = [f for f in landing.schema if f.name != schemas.DELIVERY_COLUMN]
    missing = lambda f: F.col(f.name).isNull() | (F.isnan(f.name) if f.dataType.typeName() == "double" else F.lit(False))
    dated = landing.withColumn("month_date", month_start(schemas.DELIVERY_COLUMN))
    months = (dated.groupBy("month_date").agg(F.count(F.lit(1)).alias("row_count"), F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.count_if(missing(f)).alias("null_count")) for f in columns]).alias("nulls"))
        .withColumn("following", F.lead("month_date").over(Window.orderBy("month_date")))  # a row for each month
        .withColumn("first", F.min("month_date").over(Window.partitionBy())))
    coded = [f.name for f in columns if f.name in CODED_COLUMNS]
    values = (dated.select("month_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in coded])).alias("v"))
        .groupBy("month_date", "v.column_name", "v.value").count())
    fresh = F.col("value").isNotNull() & (
        F.min("month_date").over(Window.partitionBy("column_name", "value")) == F.col("month_date"))
    # a month's shares count for it and against the month that follows
    share = F.col("count") / F.col("row_count")
    sides = F.array(F.struct(F.col("month_date").alias("month"), share.alias("share"), F.col("fresh")),
                    F.struct(F.col("following").alias("month"), (-share).alias("share"), F.lit(False).alias("fresh")))
    shifts = (values.withColumn("fresh", fresh).join(months.select("month_date", "row_count", "following"), "month_date")
              .select("column_name", "value", F.inline(sides)).where("month is not null")
              .groupBy("column_name", "value", "month").agg(F.sum("share").alias("change"), F.max("fresh").alias("fresh"))
              .groupBy("column_name", F.col("month").alias("month_date"))
              .agg(F.count_if("fresh").alias("new_values"), F.round(F.sum(F.abs("change")) / 2, 6).alias("distance")))
    later = lambda c: F.when(F.col("month_date") > F.col("first"), F.col(c)).alias(c)
    return (months.select("month_date", "row_count", "first", F.inline("nulls")).join(shifts, ["column_name", "month_date"], "left")
            .select(F.lit(name).alias("source_name"), "column_name", "month_date", "row_count", "null_count",
                    later("new_values"), later("distance")))


def source_drift_report(landings: dict) -> DataFrame:
    """``source_drift`` of several landing tables, given by name."""
    return reduce(DataFrame.unionByName, [source_drift(landing, name) for name, landing in landings.items()])
