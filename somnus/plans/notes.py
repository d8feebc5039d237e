"""Clinician notes: time text parsing, contact-detail detection and redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus.functions import contact
from somnus.functions.dates import iso_wallclock_ok, parse_iso_wallclock


def parse_temporal(notes: DataFrame) -> DataFrame:
    parsed = parse_iso_wallclock("note_date")
    return notes.select("note_id", F.col("note_date").alias("note_text"),
                        parsed.alias("note_ts"), iso_wallclock_ok("note_date", parsed)
                        .alias("parsed_ok"))


def notes_with_contact_details(stg_notes: DataFrame) -> DataFrame:
    flagged = stg_notes.select("note_id", "patient_id",
                               F.coalesce(contact.has_email("content"), F.lit(False))
                               .alias("has_email"),
                               F.coalesce(contact.has_phone("content"), F.lit(False))
                               .alias("has_phone"))
    return flagged.where(F.col("has_email") | F.col("has_phone"))


def notes_redacted(stg_notes: DataFrame) -> DataFrame:
    text, count = contact.redact("content")
    return stg_notes.select("note_id", "patient_id", text.alias("redacted_content"),
                            count.alias("redactions"))


def note_near_duplicates(stg_notes: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of notes whose 5-word shingle sets have Jaccard similarity >= threshold.

    One note per id (the smallest content), notes without content left out.
    """
    from somnus.operators.similarity import near_duplicate_pairs
    notes = (stg_notes.where(F.col("content").isNotNull())
             .groupBy("note_id").agg(F.min("content").alias("content")))
    pairs = near_duplicate_pairs(notes, "note_id", "content", threshold=threshold)
    return pairs.select(F.col("id_a").alias("note_a"), F.col("id_b").alias("note_b"),
                        F.col("similarity").cast("double"))
