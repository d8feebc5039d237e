"""The current appointments, kept up to date from the booking system's change feed.

Each batch of the feed is reduced to the latest status change and the latest
move of every appointment, and stored by one commit.  The latest of several
batches is the latest of their latest, so neither the order of arrival nor
repeated deliveries, replays or restarts alter the result, and a batch costs
what it holds, whatever the size of the appointment table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from somnus.functions.text import lower_trim
from somnus.sources.landing import table_path
from somnus.streaming.ledger import BatchLedger
from somnus.streaming.sources import run_stream

CHANGE_SCHEMA = ("change_id string, appointment_id string, change_type string, changed_at timestamp_ntz, "
                 "new_date date, received_at timestamp_ntz")
LATEST_SCHEMA = ("appointment_id string, outcome struct<changed_at: timestamp_ntz, change_id: string, kind: string>, "
                 "moved struct<changed_at: timestamp_ntz, change_id: string, new_date: date>")
STATUS_CHANGES = ("cancelled", "completed", "no_show", "rescheduled")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest status change and the latest move to a known date of every appointment."""
    rows = (changes.where("appointment_id is not null and changed_at is not null")
            .withColumn("kind", lower_trim("change_type")))
    outcome = F.when(F.col("kind").isin(*STATUS_CHANGES), F.struct("changed_at", "change_id", "kind"))
    moved = F.when((F.col("kind") == "rescheduled") & F.col("new_date").isNotNull(),
                   F.struct("changed_at", "change_id", "new_date"))
    return rows.groupBy("appointment_id").agg(F.max(outcome).alias("outcome"), F.max(moved).alias("moved"))


def follow_changes(spark: SparkSession, root: str, stg_appointments: DataFrame, state_root: str,
                   once: bool = True) -> BatchLedger:
    """Take in new deliveries of the feed; changes to unknown appointments go to the table ``unknown``."""
    ledger = BatchLedger(spark, f"{state_root}/changes")
    known = stg_appointments.select("appointment_id")

    def handle(batch: DataFrame, batch_id: int):
        if not ledger.is_committed(batch_id):
            ledger.write(batch_id, {"latest": latest_changes(batch),
                                    "unknown": batch.join(known, "appointment_id", "left_anti")})

    # written as a pattern, the path may be one file as well as a folder that files are added to
    feed = spark.readStream.schema(CHANGE_SCHEMA).parquet(table_path(root, "{appointment_changes}"))
    run_stream(feed, handle, f"{state_root}/changes-checkpoint", once=once)
    return ledger


def current_appointments(stg_appointments: DataFrame, ledger: BatchLedger) -> DataFrame:
    """One row per appointment: its latest staged version with the changes taken in so far."""
    columns = stg_appointments.columns
    staged = (stg_appointments.groupBy("appointment_id")
              .agg(F.max(F.struct("created_at", *[c for c in columns if c not in ("appointment_id", "created_at")])).alias("v"))
              .select("appointment_id", "v.*"))
    latest = ledger.read("latest", LATEST_SCHEMA).groupBy("appointment_id").agg(
        F.max("outcome").alias("outcome"), F.max("moved").alias("moved"))
    kind = F.when(F.col("outcome.kind") == "rescheduled", "scheduled").otherwise(F.col("outcome.kind"))
    changed = {"status": F.coalesce(kind, "status"), "appointment_date": F.coalesce("moved.new_date", "appointment_date")}
    return staged.join(latest, "appointment_id", "left").select(
        *[changed.get(c, F.col(c)).alias(c) for c in columns], F.col("outcome.changed_at").alias("status_changed_at"))
