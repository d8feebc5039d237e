"""The next row of an ordered sequence per group, without hot-group stragglers.

Rows of a group (for example all visits of one patient) are ordered by a date
(nulls last) and then by an id.  A window over a whole group would send one
placeholder key with a third of all rows to one task.  So a first window looks
within (group, date) only, and settles every row but the last of each day.  A
second window links the days: it gathers just the first and last row of each
day by group, while the settled rows stay spread by date.  The input is read
once, and no task holds more of a group than one of its days and two rows of
every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def next_in_sequence(df: DataFrame, group_col: str, date_col: str, id_col: str,
                     carry: list, out_prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>`` for each carried column ``c``.

    The order is ``date_col`` ascending with nulls last, then ``id_col``, then
    the carried columns (so rows tied on date and id are still ordered
    deterministically).  Null groups form one group.
    """
    ties = [F.col(c).asc_nulls_first() for c in [id_col, *(c for c in carry if c not in (id_col, date_col))]]
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    day = Window.partitionBy(group_col, date_col).orderBy(*ties)
    rows = df.withColumns({"_same_day": F.lead(carried).over(day), "_number": F.row_number().over(day)})

    settled = F.col("_same_day").isNotNull() & (F.col("_number") > 1)
    rows = rows.withColumn("_apart", F.when(settled, F.struct(F.col(date_col).alias("d"))))
    ends = Window.partitionBy(group_col, "_apart").orderBy(F.col(date_col).asc_nulls_last(), "_number")
    rows = rows.withColumn("_next", F.coalesce("_same_day", F.lead(carried).over(ends)))
    return rows.select(*df.columns, *[F.col("_next")[c].alias(f"{out_prefix}{c}") for c in carry])
