"""Incremental loading by a high-water mark.

The load rule of every incremental source: a row is appended when its mark
column is strictly later than the largest value already loaded; while the
target holds no non-null mark every row is appended.  Rows equal to the mark,
late rows and rows with a null mark are dropped.

``replay_deliveries`` applies the rule to many deliveries at once, giving the
same rows as loading them one after another in arrival order: the mark in
force for a delivery is the running maximum of the marks of the earlier
successful deliveries (a kept delivery's largest value is always kept, so its
maximum is exactly what it adds to the target).  That turns a loop of tiny
jobs into one aggregation, one small ordered window over one row per delivery
and one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from somnus.functions.dates import ts_lit


def high_water_mark(target: DataFrame, column: str) -> DataFrame:
    """One row, column ``mark``: the largest non-null value, or null."""
    return target.agg(F.max(F.col(column)).alias("mark"))


def newer_than(column: str, mark) -> Column:
    """Predicate of the incremental rule for a mark given as a Column or value."""
    if not isinstance(mark, Column):
        mark = ts_lit(mark)
    return mark.isNull() | (F.col(column) > mark)


def filter_incremental(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly newer than ``mark``; every row when ``mark`` is None.

    The mark is a TIMESTAMP_NTZ literal built from text, so the comparison is on
    wall-clock values whatever the session time zone.
    """
    if mark is None:
        return df
    return df.where(F.col(column) > ts_lit(mark))


def delivery_marks(df: DataFrame, mark_column: str, delivery_column: str,
                   failed: Column | None = None, initial_mark=None) -> DataFrame:
    """One row per delivery: ``_delivery_failed`` and ``_mark_in_force``, the target's mark when it is loaded.

    ``failed`` flags rows whose presence makes their whole delivery fail;
    ``initial_mark`` is the target's mark before the first delivery (None for an
    empty target).
    """
    flagged = df.withColumn("_row_failed", failed if failed is not None else F.lit(False))
    per_delivery = (flagged.groupBy(delivery_column)
                    .agg(F.max(mark_column).alias("_delivery_max"),
                         F.max(F.col("_row_failed")).alias("_delivery_failed")))
    # One row per delivery: the window's single ordered partition is bounded by
    # the arrival schedule, not by the data volume.
    earlier = Window.orderBy(delivery_column).rowsBetween(Window.unboundedPreceding, -1)
    contributed = F.max(F.when(~F.col("_delivery_failed"), F.col("_delivery_max"))).over(earlier)
    start = ts_lit(initial_mark)
    return per_delivery.select(
        delivery_column, "_delivery_failed",
        F.greatest(start, contributed).alias("_mark_in_force"))


def with_outcome(df: DataFrame, marks: DataFrame, mark_column: str, delivery_column: str) -> DataFrame:
    """Annotate every row with its delivery's ``delivery_marks`` and with ``_kept``.

    The marks are broadcast: they are as small as the arrival schedule, while Spark
    judges them by the size of the rows they come from and would shuffle all rows.
    """
    out = df.join(F.broadcast(marks), delivery_column, "left")
    kept = (~F.col("_delivery_failed")) & (
        F.col("_mark_in_force").isNull()
        | F.coalesce(F.col(mark_column) > F.col("_mark_in_force"), F.lit(False)))
    return out.withColumn("_kept", kept)


def replay_deliveries(df: DataFrame, mark_column: str, delivery_column: str,
                      failed: Column | None = None, initial_mark=None) -> DataFrame:
    """Annotate every row with the outcome of loading deliveries in order.

    Adds ``_mark_in_force``, ``_delivery_failed`` and ``_kept``; see ``delivery_marks``.
    """
    marks = delivery_marks(df, mark_column, delivery_column, failed, initial_mark)
    return with_outcome(df, marks, mark_column, delivery_column)
