"""The append-only ingestion audit log.

One row per load attempt: source, file, rows loaded, time, status and the
error text cut to 2,000 characters.  ``log_id`` continues after the largest
existing id without gaps, in order of ingested_at and then source order.
Numbering assumes a single writer per log, as the loaders run in sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from somnus.operators.sinks import append_rows, read_or_empty
from somnus.schemas import INGESTION_LOG_SCHEMA

SOURCE_ORDER = ("clinics", "clinicians", "patients", "appointments", "sleep_studies",
                "clinician_notes", "billing")
MAX_ERROR_CHARS = 2000


def number_entries(entries: DataFrame, after_id) -> DataFrame:
    """Give ``entries`` consecutive log ids after ``after_id`` (a Column or value).

    The entries of one run are few (one per delivery and source), so the
    ordering window over them is small.
    """
    order = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SOURCE_ORDER]),
                                        F.col("source_name")), F.lit(len(SOURCE_ORDER) + 1))
    w = Window.orderBy("ingested_at", order, "file_name")
    base = after_id if hasattr(after_id, "_jc") else F.lit(after_id or 0)
    return entries.select(
        (F.row_number().over(w) + base).cast("long").alias("log_id"), "source_name",
        "file_name", F.col("rows_ingested").cast("long"), "ingested_at", "status",
        F.substring(F.col("error_message"), 1, MAX_ERROR_CHARS).alias("error_message"))


class AuditLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, INGESTION_LOG_SCHEMA)

    def last_id(self) -> int:
        value = self.read().agg(F.max("log_id")).first()[0]
        return int(value or 0)

    def append(self, entries: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append entries (without log_id), those of a ``batch_id`` only once; returns the appended rows."""
        last = self.last_id()
        append_rows(number_entries(entries, last), self.path, batch_id)
        return self.read().where(F.col("log_id") > last)
