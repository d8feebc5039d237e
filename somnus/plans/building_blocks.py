"""Each building block of the clinic model applied on its own to whole tables.

The model composes these pieces; running one alone shows exactly what it
contributes (a key, a flag, a cleaned value, a join or an alignment step)
next to its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus import schemas
from somnus.functions import masking
from somnus.functions.clinical import is_follow_up_type, severity_category
from somnus.functions.dates import age_in_years, date_lit, days_between, month_label, month_start, ts_lit
from somnus.functions.keys import hash_email, hash_phone, surrogate_key
from somnus.functions.rates import half_up_ratio
from somnus.functions.text import lower_trim, trim_spaces, upper_trim
from somnus.operators.lookup import bounded_broadcast, lookup_key
from somnus.plans.metrics import LOOKUP_ROWS
from somnus.plans.model import ClinicModel

FOLLOW_UP_DAYS = 30


def surrogate_keys(stg_appointments: DataFrame) -> DataFrame:
    return stg_appointments.select("appointment_id",
                                   surrogate_key("appointment_id").alias("appointment_sk"))


def normalized_text(raw_appointments: DataFrame) -> DataFrame:
    return raw_appointments.select(
        "appointment_id", "appointment_type", "status",
        lower_trim("appointment_type").alias("appointment_type_clean"),
        lower_trim("status").alias("status_clean"),
        trim_spaces("clinic_id").alias("clinic_id_trimmed"),
        upper_trim("clinic_id").alias("clinic_id_upper"))


def default_nulls(raw_appointments: DataFrame, raw_patients: DataFrame) -> DataFrame:
    appts = raw_appointments.select(
        F.lit("appointments").alias("table_name"), F.col("appointment_id").alias("record_id"),
        F.col("duration_minutes").cast("string").alias("value"),
        F.coalesce("duration_minutes", F.lit(30)).cast("string").alias("value_or_default"))
    people = raw_patients.select(
        F.lit("patients").alias("table_name"), F.col("patient_id").alias("record_id"),
        F.col("is_active").cast("string").alias("value"),
        F.coalesce("is_active", F.lit(True)).cast("string").alias("value_or_default"))
    return appts.unionByName(people)


def full_names(stg_patients: DataFrame) -> DataFrame:
    return stg_patients.select("patient_id", "first_name", "last_name",
                               F.concat("first_name", F.lit(" "), "last_name").alias("full_name"))


def contact_hashes(stg_patients: DataFrame) -> DataFrame:
    return stg_patients.select("patient_id", "email", hash_email("email").alias("email_hash"),
                               "phone", hash_phone("phone").alias("phone_hash"))


def ages(stg_patients: DataFrame, as_of) -> DataFrame:
    return stg_patients.select("patient_id", "date_of_birth",
                               age_in_years("date_of_birth", date_lit(as_of)).alias("age"))


def report_days(stg_sleep_studies: DataFrame) -> DataFrame:
    return stg_sleep_studies.select(
        "study_id", "study_date", "report_generated_at",
        days_between("study_date", "report_generated_at").alias("days_to_report"))


def month_starts(stg_appointments: DataFrame) -> DataFrame:
    return stg_appointments.select(
        "appointment_id", "appointment_date",
        month_start("appointment_date").alias("appointment_month"),
        month_label(month_start("appointment_date")).alias("month_year"))


def status_flags(stg_appointments: DataFrame) -> DataFrame:
    return stg_appointments.select(
        "appointment_id", "appointment_type", "status",
        (F.col("status") == "completed").alias("is_completed"),
        is_follow_up_type("appointment_type").alias("is_follow_up"))


def severity_bands(stg_sleep_studies: DataFrame) -> DataFrame:
    return stg_sleep_studies.select("study_id", "ahi_score",
                                    severity_category("ahi_score").alias("severity_category"))


def active_flags(raw_clinics: DataFrame, raw_clinicians: DataFrame) -> DataFrame:
    return (raw_clinics.select(F.lit("clinics").alias("table_name"),
                               F.col("clinic_id").alias("record_id"), F.lit(True).alias("is_active"))
            .unionByName(raw_clinicians.select(F.lit("clinicians").alias("table_name"),
                                               F.col("clinician_id").alias("record_id"),
                                               F.lit(True).alias("is_active"))))


def build_stamps(dim_clinics: DataFrame, run_ts) -> DataFrame:
    return dim_clinics.select("clinic_sk", ts_lit(run_ts).alias("built_at"))


def masked_values(dim_patients: DataFrame, role) -> DataFrame:
    return dim_patients.select(
        "patient_sk", masking.mask_string("email_hash", role).alias("email_hash"),
        masking.mask_string("phone_hash", role).alias("phone_hash"),
        masking.mask_date("date_of_birth", role).alias("date_of_birth"))


def key_lookups(stg_appointments: DataFrame, dim_patients: DataFrame) -> DataFrame:
    """Appointments with the patient key looked up by patient id (left join)."""
    return lookup_key(stg_appointments.select("appointment_id", "patient_id"), dim_patients,
                      "patient_id", "patient_sk")


def billing_with_known_clinics(stg_billing: DataFrame, dim_clinics: DataFrame) -> DataFrame:
    """Billing lines of known clinics only (inner join), with the clinic key."""
    clinics = bounded_broadcast(dim_clinics.select("clinic_id", "clinic_sk"), LOOKUP_ROWS)
    return stg_billing.select("billing_id", "clinic_id", "service_date", "amount").join(
        clinics, "clinic_id", "inner")


def clinic_month_spine(model: ClinicModel) -> DataFrame:
    a = model.monthly_appointment_counts.select("clinic_sk", F.col("appointment_month")
                                                .alias("month_date"))
    s = model.monthly_study_counts.select("clinic_sk", F.col("study_month").alias("month_date"))
    return a.unionByName(s).distinct()


def aligned_measures(model: ClinicModel) -> DataFrame:
    """The spine with the three measure sets aligned on (clinic, month), absent as 0."""
    mart = model.mart_clinic_monthly_metrics
    return mart.select("clinic_sk", "month_date", "total_appointments", "completed_appointments",
                       "cancelled_appointments", "no_show_appointments",
                       "patients_with_followup_30d", "patients_needing_followup",
                       "total_studies", "completed_studies", "total_billed_amount",
                       "total_collected_amount")


def guarded_rates(model: ClinicModel) -> DataFrame:
    m = aligned_measures(model)
    return m.select("clinic_sk", "month_date",
                    half_up_ratio("completed_appointments", "total_appointments")
                    .alias("appointment_completion_rate"),
                    half_up_ratio("completed_studies", "total_studies").alias("study_completion_rate"),
                    half_up_ratio("patients_with_followup_30d", "patients_needing_followup")
                    .alias("followup_compliance_rate"))


def follow_up_flags(led: DataFrame) -> DataFrame:
    gap = days_between("appointment_date", "next_appointment_date")
    return led.select("appointment_id", "patient_id", "appointment_date", "next_appointment_date",
                      F.coalesce(gap <= FOLLOW_UP_DAYS, F.lit(False)).alias("has_follow_up_within_30d"))


def without_optional_columns(landing_appointments: DataFrame) -> DataFrame:
    """Appointments as delivered, without the free-text notes column."""
    return landing_appointments.drop(*schemas.APPOINTMENTS.dropped)
