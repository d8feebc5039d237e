"""The list of erased patients, by which loads skip rows that are delivered again.

It holds hashes only: of the patients' ids, and of their appointments' ids, since
notes and bills without a patient belong to the patient of their appointment.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from somnus import schemas
from somnus.operators.sinks import append_rows, batch_folders, read_or_empty

KEY_SCHEMA = "key string"
BY_APPOINTMENT = ("clinician_notes", "billing")  # tables whose rows may lack the patient


def _key(kind: str, column: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{kind}:"), F.col(column)), 256)


def owner_key(table: schemas.RawTable) -> Column | None:
    """The key by which a row is erased; null for rows that belong to nobody."""
    if "patient_id" not in dict(table.columns):
        return None
    patient = _key("patient", "patient_id")
    return F.coalesce(patient, _key("appointment", "appointment_id")) if table.name in BY_APPOINTMENT else patient


class ErasedIds:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def keys(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, KEY_SCHEMA).distinct()

    def add(self, ids: DataFrame, kind: str) -> int:
        """Add the ids in the only column of ``ids``, a ``patient``'s or ``appointment``'s; returns how many are new."""
        new = ids.select(_key(kind, ids.columns[0]).alias("key")).where("key is not null").distinct()
        return append_rows(new.join(self.keys(), "key", "left_anti"), self.path, uuid4().hex)

    def flagged(self, rows: DataFrame, table: schemas.RawTable) -> DataFrame:
        """Add ``_erased``: whether the row belongs to an erased patient."""
        # hashed in the join itself, so that rows are shuffled without their key; no sort computes it again
        listed = self.keys().select(F.col("key").alias("_owner"), F.lit(True).alias("_listed")).hint("shuffle_hash")
        return (rows.join(listed, owner_key(table) == F.col("_owner"), "left")
                .withColumn("_erased", F.coalesce("_listed", F.lit(False))).drop("_owner", "_listed"))

    def _concerns(self, table: schemas.RawTable) -> bool:
        return owner_key(table) is not None and bool(batch_folders(self.spark, self.path))

    def without(self, rows: DataFrame, table: schemas.RawTable) -> DataFrame:
        return self.flagged(rows, table).where("not _erased").select(*rows.columns) if self._concerns(table) else rows

    def not_kept(self, replayed: DataFrame, table: schemas.RawTable) -> DataFrame:
        """The outcome of a load rule in which no row of an erased patient is kept; their appointments join the list."""
        if not self._concerns(table):
            return replayed
        flagged = self.flagged(replayed, table)
        if table.name == "appointments":
            self.add(flagged.where("_erased").select("appointment_id"), "appointment")
        return flagged.withColumn("_kept", F.col("_kept") & ~F.col("_erased")).drop("_erased")
