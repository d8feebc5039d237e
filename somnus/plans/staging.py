"""Staging: light cleaning of the raw tables, one function per table.

Each keeps the raw columns in order (without the load stamp), removes rows
without their id, trims the space character from the ends of text and folds
the case of coded values.  Nothing is de-duplicated: every version and every
repeat of a row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus.functions.text import lower_trim, trim_spaces, upper_trim

DEFAULT_DURATION_MINUTES = 30


def stg_patients(raw: DataFrame, carry=()) -> DataFrame:
    """Cleaned patients; ``carry`` names extra input columns to keep at the end."""
    return (raw.where(F.col("patient_id").isNotNull())
            .select("patient_id",
                    trim_spaces("first_name").alias("first_name"),
                    trim_spaces("last_name").alias("last_name"),
                    "date_of_birth",
                    upper_trim("gender").alias("gender"),
                    lower_trim("email").alias("email"),
                    trim_spaces("phone").alias("phone"),
                    "clinic_id",
                    F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
                    "created_at", "updated_at", *carry))


def stg_appointments(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("appointment_id").isNotNull())
            .select("appointment_id", "patient_id", "clinic_id", "clinician_id",
                    "appointment_date",
                    lower_trim("appointment_type").alias("appointment_type"),
                    lower_trim("status").alias("status"),
                    F.coalesce(F.col("duration_minutes"),
                               F.lit(DEFAULT_DURATION_MINUTES).cast("long")).alias("duration_minutes"),
                    "created_at"))


def stg_sleep_studies(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("study_id").isNotNull())
            .select("study_id", "patient_id", "clinic_id", "clinician_id", "study_date",
                    lower_trim("study_type").alias("study_type"),
                    lower_trim("status").alias("status"),
                    "ahi_score", "odi_score", "spo2_nadir", "report_generated_at",
                    "created_at"))


def stg_clinician_notes(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("note_id").isNotNull() & F.col("patient_id").isNotNull())
            .select("note_id", "patient_id", "clinician_id", "appointment_id", "note_date",
                    lower_trim("note_type").alias("note_type"),
                    trim_spaces("content").alias("content"),
                    "created_at"))


def stg_billing(raw: DataFrame) -> DataFrame:
    """Positive amounts only: refunds, zeros and missing amounts are dropped."""
    positive = (F.col("amount") > 0) & ~F.isnan(F.col("amount"))
    return (raw.where(F.col("billing_id").isNotNull() & positive)
            .select("billing_id", "patient_id", "clinic_id", "appointment_id", "service_date",
                    upper_trim("service_code").alias("service_code"),
                    trim_spaces("service_description").alias("service_description"),
                    "amount",
                    trim_spaces("insurance_provider").alias("insurance_provider"),
                    lower_trim("billing_status").alias("billing_status"),
                    trim_spaces("billing_month").alias("billing_month"),
                    "created_at"))
