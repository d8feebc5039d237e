"""Loading deliveries that may be refused and are sent again.

A delivery with a row that can't be stored is refused whole.  The sender learns
of all refused deliveries by one error, before anything after them is loaded, so
their second versions take their place in the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from somnus import schemas
from somnus.plans.loads import AUDIT_COLUMNS, Warehouse, ingest_incremental, record
from somnus.plans.raw import load_failure
from somnus.session import stored

RECEIVED = schemas.DELIVERY_COLUMN
REASON = "delivery breaks a not-null, length or time-format rule"


class RefusedDeliveries(ValueError):
    """Some deliveries can't be loaded; ``deliveries`` has their ``received_at``."""

    def __init__(self, source: str, deliveries: DataFrame):
        super().__init__(f"{source}: {deliveries.count()} deliveries refused: {REASON}")
        self.deliveries = deliveries


def check_deliveries(warehouse: Warehouse, table: schemas.RawTable, rows: DataFrame, file_name: str) -> None:
    """Audit every delivery with a row that can't be stored as failed, and raise if there is one."""
    refused = stored(rows.where(load_failure(table, rows.columns)).select(RECEIVED).distinct(), f"refused-{table.name}")
    if not refused.isEmpty():
        record(warehouse, [refused.select(
            F.lit(table.name).alias("source_name"), F.lit(file_name).alias("file_name"), F.lit(0).cast("long").alias("rows_ingested"),
            F.col(RECEIVED).alias("ingested_at"), F.lit("failed").alias("status"), F.lit(REASON).alias("error_message"),
        ).select(*AUDIT_COLUMNS)])
        raise RefusedDeliveries(table.name, refused)


def load_with_retry(warehouse: Warehouse, table: schemas.RawTable, rows: DataFrame, file_name: str,
                    send_again: Callable[[DataFrame], DataFrame]) -> tuple:
    """Load all deliveries of a source, refused ones as they are sent again.

    ``send_again`` gets the refused deliveries and returns the rows of those that
    have a second version; the others are left out.  A second version that is
    refused too isn't sent a third time.  Returns (source, deliveries, attempts,
    failed attempts, rows in the raw table).
    """
    rows = stored(rows, f"sent-{table.name}")
    known = warehouse.log.last_id()
    try:
        check_deliveries(warehouse, table, rows, file_name)
    except RefusedDeliveries as error:
        accepted = rows.join(error.deliveries, RECEIVED, "left_anti")
        again = send_again(error.deliveries).select(*accepted.columns)
        to_load = accepted.unionByName(again)
    else:
        to_load = rows
    record(warehouse, [ingest_incremental(warehouse, table, to_load, file_name, on_error="raise")])
    attempts = warehouse.log.read().where((F.col("log_id") > known) & (F.col("source_name") == table.name))
    figures = attempts.agg(F.count(F.lit(1)), F.count_if(F.col("status") == "failed")).first()
    return (table.name, rows.select(RECEIVED).distinct().count(), *figures, warehouse.read_raw(table).count())
