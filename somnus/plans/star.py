"""The star schema: three dimensions and two facts.

Keys are MD5 digests of the natural keys.  Facts look keys up by exact id
equality with left joins, so an unknown id gives a null key and a dimension
that repeats an id multiplies the fact rows (patient versions do).  The two
small lookup dimensions are broadcast behind a size check; the patient
dimension grows with the data and is joined by shuffle, where adaptive
execution splits a hot patient key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus.functions.clinical import is_follow_up_type, severity_category
from somnus.functions.dates import age_in_years, date_lit, days_between, month_start, ts_lit
from somnus.functions.keys import hash_email, hash_phone, surrogate_key
from somnus.operators.lookup import lookup_key
from somnus.operators.sequence import next_in_sequence

DEFAULT_AS_OF = "2024-10-01"
DEFAULT_RUN_TS = "2024-10-01 06:00:00"
LOOKUP_ROWS = 200_000
FOLLOW_UP_WINDOW_DAYS = 30


def _full_name(first, last):
    # concat is null when either part is null, unlike concat_ws
    return F.concat(first, F.lit(" "), last)


def dim_clinics(raw_clinics: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return (raw_clinics.where(F.col("clinic_id").isNotNull())
            .select(surrogate_key("clinic_id").alias("clinic_sk"), "clinic_id", "clinic_name",
                    "city", "province", F.lit(True).alias("is_active"),
                    ts_lit(run_ts).alias("built_at")))


def dim_clinicians(raw_clinicians: DataFrame, dim_clinics_df: DataFrame,
                   run_ts=DEFAULT_RUN_TS) -> DataFrame:
    base = raw_clinicians.where(F.col("clinician_id").isNotNull())
    joined = lookup_key(base, dim_clinics_df, "clinic_id", "clinic_sk",
                        broadcast_rows=LOOKUP_ROWS)
    first, last = F.trim(F.col("first_name")), F.trim(F.col("last_name"))
    return joined.select(surrogate_key("clinician_id").alias("clinician_sk"), "clinician_id",
                         first.alias("first_name"), last.alias("last_name"),
                         _full_name(first, last).alias("full_name"), "specialty", "clinic_id",
                         "clinic_sk", F.lit(True).alias("is_active"),
                         ts_lit(run_ts).alias("built_at"))


def dim_patients(stg_patients_df: DataFrame, dim_clinics_df: DataFrame, as_of=DEFAULT_AS_OF,
                 run_ts=DEFAULT_RUN_TS) -> DataFrame:
    joined = lookup_key(stg_patients_df, dim_clinics_df, "clinic_id", "clinic_sk",
                        broadcast_rows=LOOKUP_ROWS)
    return joined.select(
        surrogate_key("patient_id").alias("patient_sk"), "patient_id", "first_name", "last_name",
        _full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "date_of_birth", age_in_years("date_of_birth", date_lit(as_of)).alias("age"), "gender",
        hash_email("email").alias("email_hash"), hash_phone("phone").alias("phone_hash"),
        "clinic_id", "clinic_sk", "is_active", "created_at", "updated_at",
        ts_lit(run_ts).alias("built_at"))


def next_appointment_lead(stg_appointments_df: DataFrame) -> DataFrame:
    """Every staged appointment with the date and type of the patient's next one.

    Order per patient: date ascending with nulls last, then appointment id;
    null patient ids form one group.  The next visit may have any status,
    type or clinic and may fall on the same day.
    """
    return next_in_sequence(stg_appointments_df, "patient_id", "appointment_date",
                            "appointment_id", ["appointment_date", "appointment_type"])


def _attach_dimension_keys(rows: DataFrame, dim_patients_df, dim_clinics_df, dim_clinicians_df):
    rows = lookup_key(rows, dim_patients_df, "patient_id", "patient_sk")
    rows = lookup_key(rows, dim_clinics_df, "clinic_id", "clinic_sk", broadcast_rows=LOOKUP_ROWS)
    return lookup_key(rows, dim_clinicians_df, "clinician_id", "clinician_sk",
                      broadcast_rows=LOOKUP_ROWS)


def fct_appointments(stg_appointments_df: DataFrame, dim_patients_df: DataFrame,
                     dim_clinics_df: DataFrame, dim_clinicians_df: DataFrame,
                     run_ts=DEFAULT_RUN_TS) -> DataFrame:
    # The next appointment is found on the staged rows, before any key lookup,
    # so patient versions cannot make a row its own successor.
    led = next_appointment_lead(stg_appointments_df)
    keyed = _attach_dimension_keys(led, dim_patients_df, dim_clinics_df, dim_clinicians_df)
    gap = days_between("appointment_date", "next_appointment_date")
    return keyed.select(
        surrogate_key("appointment_id").alias("appointment_sk"), "appointment_id", "patient_sk",
        "clinic_sk", "clinician_sk", "appointment_date",
        month_start("appointment_date").alias("appointment_month"), "appointment_type", "status",
        "duration_minutes", (F.col("status") == "completed").alias("is_completed"),
        is_follow_up_type("appointment_type").alias("is_follow_up"),
        "next_appointment_date", gap.alias("days_to_next_appointment"),
        F.coalesce(gap <= FOLLOW_UP_WINDOW_DAYS, F.lit(False)).alias("has_follow_up_within_30d"),
        "created_at", ts_lit(run_ts).alias("built_at"))


def fct_sleep_studies(stg_sleep_studies_df: DataFrame, dim_patients_df: DataFrame,
                      dim_clinics_df: DataFrame, dim_clinicians_df: DataFrame,
                      run_ts=DEFAULT_RUN_TS) -> DataFrame:
    keyed = _attach_dimension_keys(stg_sleep_studies_df, dim_patients_df, dim_clinics_df,
                                   dim_clinicians_df)
    return keyed.select(
        surrogate_key("study_id").alias("study_sk"), "study_id", "patient_sk", "clinic_sk",
        "clinician_sk", "study_date", month_start("study_date").alias("study_month"),
        "study_type", "status", (F.col("status") == "completed").alias("is_completed"),
        "ahi_score", "odi_score", "spo2_nadir",
        severity_category("ahi_score").alias("severity_category"), "report_generated_at",
        days_between("study_date", "report_generated_at").alias("days_to_report"),
        "created_at", ts_lit(run_ts).alias("built_at"))
