"""Reminders that a patient hasn't answered in time, found as the change feed arrives.

A batch costs what it holds and what is still open: the ledger carries the
changes of the last few days only, since older reminders are decided.  What is
decided and what is carried on are stored by one commit, so a batch that runs
again after a failure emits nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from somnus.functions.dates import ts_lit
from somnus.functions.text import lower_trim
from somnus.session import stored
from somnus.sources.landing import table_path
from somnus.streaming.changes import CHANGE_SCHEMA
from somnus.streaming.ledger import BatchLedger
from somnus.streaming.sources import run_stream

ANSWERS = ("confirmed", "rescheduled", "cancelled")
ANSWER_HOURS, DELAY_HOURS = 24, 48   # time to answer; longest way of a change into the feed
OPEN_SCHEMA = "appointment_id string, changed_at timestamp_ntz, reminder boolean, answer boolean"
NEWEST_SCHEMA = "received_at timestamp_ntz"
UNANSWERED_SCHEMA = "appointment_id string, reminded_at timestamp_ntz, clinic_id string, patient_id string"


def _hours(n: int):
    return F.expr(f"INTERVAL {n} HOURS")


def counted_changes(changes: DataFrame) -> DataFrame:
    """Reminders and answers that came in time, one row per appointment and moment."""
    kind = lower_trim("change_type")
    return (changes.where(F.col("appointment_id").isNotNull()
                          & (F.col("received_at") <= F.col("changed_at") + _hours(DELAY_HOURS)))
            .select("appointment_id", "changed_at", F.coalesce(kind == "reminder_sent", F.lit(False)).alias("reminder"),
                    F.coalesce(kind.isin(*ANSWERS), F.lit(False)).alias("answer"))
            .where("reminder or answer"))


def unanswered(changes: DataFrame) -> DataFrame:
    """Reminders without an answer from their own time to a day later.

    ``changes`` holds one row per appointment and moment, so even an appointment
    with very many changes has few rows; the nearest answer is a running minimum.
    """
    later = Window.partitionBy("appointment_id").orderBy(F.desc("changed_at"))
    return (changes.withColumn("answered_at", F.min(F.when(F.col("answer"), F.col("changed_at"))).over(later))
            .where(F.col("reminder") & (F.col("answered_at").isNull()
                                        | (F.col("answered_at") > F.col("changed_at") + _hours(ANSWER_HOURS))))
            .select("appointment_id", F.col("changed_at").alias("reminded_at")))


def with_visit(reminders: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Add the clinic and patient of each reminder's appointment, from its latest version.

    Ties go to the smallest patient, then clinic; both are null for an unknown appointment.
    """
    age = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz") - F.col("created_at")
    rank = F.struct(F.col("created_at").isNull(), age, F.col("patient_id").isNull(), "patient_id",
                    F.col("clinic_id").isNull(), "clinic_id")
    visits = (stg_appointments.join(reminders.select("appointment_id").distinct(), "appointment_id", "left_semi")
              .groupBy("appointment_id").agg(F.min_by(F.struct("clinic_id", "patient_id"), rank).alias("visit")))
    return (reminders.join(visits, "appointment_id", "left")
            .select("appointment_id", "reminded_at", "visit.clinic_id", "visit.patient_id"))


def stream_unanswered_reminders(spark: SparkSession, feed: str, stg_appointments: DataFrame, state_root: str,
                                once: bool = True) -> BatchLedger:
    """Take in new files of the change feed at ``feed``; the ledger's table ``unanswered`` holds the result.

    A reminder is decided when the feed is past the time to answer and the longest
    delay; changes that arrive later than that are left out.
    """
    ledger = BatchLedger(spark, f"{state_root}/reminders")

    def handle(batch: DataFrame, batch_id: int):
        if ledger.is_committed(batch_id):
            return
        before = ledger.read("newest", NEWEST_SCHEMA, last_only=True).agg(F.max("received_at")).first()[0]
        newest = batch.agg(F.greatest(F.max("received_at"), ts_lit(before)).alias("received_at"))
        now = newest.first()[0]
        decided_until = lambda at: ts_lit(at) - _hours(ANSWER_HOURS + DELAY_HOURS)
        arrived = counted_changes(batch)
        if before is not None:
            arrived = arrived.where(F.col("changed_at") > decided_until(before))
        changes = stored(arrived.unionByName(ledger.read("open", OPEN_SCHEMA, last_only=True))
                         .groupBy("appointment_id", "changed_at")
                         .agg(F.max("reminder").alias("reminder"), F.max("answer").alias("answer")), "reminders")
        decided = unanswered(changes).where(F.col("reminded_at") <= decided_until(now))
        ledger.write(batch_id, {"unanswered": with_visit(stored(decided, "unanswered"), stg_appointments),
                                "open": changes.where(F.col("changed_at") > decided_until(now)),
                                "newest": newest.select(ts_lit(now).alias("received_at"))})

    stream = spark.readStream.schema(CHANGE_SCHEMA).parquet(feed)
    run_stream(stream, handle, f"{state_root}/reminders-checkpoint", once=once)
    return ledger


def appointment_change_feed(root: str) -> str:
    """The feed in a landing folder, as a pattern: it may be one file or a folder that files are added to."""
    return table_path(root, "{appointment_changes}")
