"""From landing rows to the raw layer, as the loaders would store them.

Incremental sources apply the high-water-mark rule delivery by delivery (see
``operators.incremental``); a delivery with a value that
breaks the table's rules appends nothing.  Snapshot sources are stored whole
with the load time.  NaN scores become null and ISO text columns become
timestamps on the way in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from somnus import schemas
from somnus.functions.dates import parse_iso_wallclock, ts_lit
from somnus.operators.conform import row_violates
from somnus.operators.incremental import delivery_marks, with_outcome

DEFAULT_RUN_TS = "2024-10-01 06:00:00"


def nan_to_null(df: DataFrame, columns) -> DataFrame:
    """Replace NaN with null in the given floating columns; infinities stay."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})


def _typed_columns(table: schemas.RawTable) -> list:
    out = []
    for name, _ in table.stored_columns:
        col = F.col(name)
        if name in table.temporal_text:
            col = parse_iso_wallclock(col)
        if name in table.score_columns:
            col = F.when(~F.isnan(col), col)
        out.append(col.alias(name))
    return out


def load_failure(table: schemas.RawTable, columns) -> Column:
    """Row flag: the row breaks a not-null or length rule or holds unreadable time text."""
    flag = row_violates(table, columns)
    for name in table.temporal_text:
        flag = flag | (F.col(name).isNotNull() & parse_iso_wallclock(F.col(name)).isNull())
    return flag


def replay_incremental(landing: DataFrame, table: schemas.RawTable,
                       initial_mark=None) -> DataFrame:
    """Landing rows annotated with ``_kept`` / ``_delivery_failed`` / ``_mark_in_force``."""
    return with_marks(landing, table, load_marks(landing, table, initial_mark))


def load_marks(landing: DataFrame, table: schemas.RawTable, initial_mark=None) -> DataFrame:
    """One row per delivery with what decides which of its rows are loaded."""
    return delivery_marks(landing, table.mark_column, schemas.DELIVERY_COLUMN,
                          failed=load_failure(table, landing.columns),
                          initial_mark=initial_mark)


def with_marks(landing: DataFrame, table: schemas.RawTable, marks: DataFrame) -> DataFrame:
    return with_outcome(landing, marks, table.mark_column, schemas.DELIVERY_COLUMN)


def raw_from_replay(replayed: DataFrame, table: schemas.RawTable) -> DataFrame:
    return (replayed.where(F.col("_kept"))
            .select(*_typed_columns(table),
                    F.col(schemas.DELIVERY_COLUMN).alias(table.stamp_column)))


def raw_incremental(landing: DataFrame, table: schemas.RawTable, initial_mark=None) -> DataFrame:
    """The raw table after loading every delivery of ``landing`` into an empty target."""
    return raw_from_replay(replay_incremental(landing, table, initial_mark), table)


def raw_snapshot(landing: DataFrame, table: schemas.RawTable, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """A full-refresh source as stored: every row, stamped with the load time."""
    return landing.select(*_typed_columns(table), ts_lit(run_ts).alias(table.stamp_column))


def delivery_outcomes(replayed: DataFrame) -> DataFrame:
    """Per delivery: rows received, rows appended and whether the load failed."""
    return (replayed.groupBy(schemas.DELIVERY_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows_received"),
                 F.count_if(F.col("_kept")).alias("rows_kept"),
                 F.max("_delivery_failed").alias("failed"),
                 F.max("_mark_in_force").alias("mark_in_force")))
