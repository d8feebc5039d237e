"""Ready-to-run jobs over a landing folder.

Every function takes a SparkSession and the folder holding the landing
tables (``<name>.parquet`` per source) and returns the job's result as a
DataFrame.  They compose the plans of ``somnus.plans`` with the default
as-of date and build time; call the plans directly for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnus import schemas
from somnus.functions.masking import PRIVILEGED_ROLES
from somnus.plans import (audit, checks, deliveries, drift, extracts, loads, masking, metrics, notes, patients, raw,
                          repair, reports, scheduling, therapy)
from somnus.plans.model import ClinicModel, PastModel
from somnus.plans.star import next_appointment_lead as _lead
from somnus.session import run_folder, stored
from somnus.sources.landing import read_source, read_table

DEFAULT_FILTER_MARK = "2024-06-30 12:00:00"
DEFAULT_ROLE = "CLINIC_ROLE"


def _model(spark, tables_dir) -> ClinicModel:
    return ClinicModel(spark, tables_dir)


def _landings(spark, tables_dir) -> dict:
    return {t.name: read_source(spark, tables_dir, t) for t in schemas.INCREMENTAL_SOURCES}


def published_models(model: ClinicModel) -> dict:
    """Staging plans plus analytics tables materialised once in the checkpoint folder.

    Tables are materialised upstream first and each later table reads the
    materialised ones, as a published build would.
    """
    out = {name: model.model(name) for name in model.STAGING_VIEWS}
    for name in model.ANALYTICS_TABLES:
        out[name] = stored(model.model(name), name)
        model.use_published(name, out[name])
    return out


# staging ------------------------------------------------------------------------
def stg_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stg_patients


def stg_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stg_appointments


def stg_sleep_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stg_sleep_studies


def stg_clinician_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stg_clinician_notes


def stg_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stg_billing


# star schema and mart --------------------------------------------------------------
def dim_clinics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_clinics


def dim_clinicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_clinicians


def dim_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_patients


def fct_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fct_appointments


def fct_sleep_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fct_sleep_studies


def next_appointment_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    led = _lead(_model(spark, tables_dir).stg_appointments)
    return led.select("appointment_id", "patient_id", "appointment_date", "appointment_type",
                      "next_appointment_date", "next_appointment_type")


def monthly_appointment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).monthly_appointment_counts


def monthly_study_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).monthly_study_counts


def monthly_billing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).monthly_billing_totals


def mart_clinic_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the KPI mart as a fully replaced table and read it back."""
    return materialize_model(spark, tables_dir)


def province_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.province_monthly_rollup(_model(spark, tables_dir).mart_clinic_monthly_metrics)


def monthly_kpi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_kpi_trend(_model(spark, tables_dir).mart_clinic_monthly_metrics)


def top_clinics_by_collected(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return metrics.top_clinics_by_collected(m.monthly_billing_totals, m.dim_clinics, k=3)


def masked_dim_patients(spark: SparkSession, tables_dir: str, role=DEFAULT_ROLE) -> DataFrame:
    """Publish a masked view of the patient dimension for every role, and read that of ``role``."""
    views = masking.publish_masked_views(_model(spark, tables_dir).dim_patients,
                                         dict.fromkeys([*PRIVILEGED_ROLES, DEFAULT_ROLE, role]))
    return spark.table(views[role])


# reports ------------------------------------------------------------------------------
def care_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.care_gaps(_lead(_model(spark, tables_dir).stg_appointments))


def care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.care_episodes(_model(spark, tables_dir).stg_appointments)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_retention(_model(spark, tables_dir).stg_appointments)


def study_to_therapy_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return reports.study_to_therapy_days(m.stg_sleep_studies, m.stg_appointments)


def care_pathway_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return reports.care_pathway_funnel(m.stg_appointments, m.stg_sleep_studies)


def distinct_patients_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_patients_monthly(_model(spark, tables_dir).stg_appointments)


def approx_distinct_patients_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_patients_monthly(_model(spark, tables_dir).stg_appointments)


def ahi_quantiles_by_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ahi_quantiles_by_clinic(_model(spark, tables_dir).stg_sleep_studies)


def report_turnaround_by_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_turnaround_by_clinic(_model(spark, tables_dir).fct_sleep_studies)


def severity_mix_by_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return reports.severity_mix_by_clinic(m.fct_sleep_studies, m.dim_clinics)


def no_show_rate_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.no_show_rate_by_lead_time(_model(spark, tables_dir).stg_appointments)


def clinician_monthly_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clinician_monthly_workload(_model(spark, tables_dir).stg_appointments)


def clinician_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return reports.clinician_revenue(m.stg_billing, m.stg_appointments)


def insurer_collection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.insurer_collection_rates(_model(spark, tables_dir).stg_billing)


def billing_month_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.billing_month_mismatch(_model(spark, tables_dir).stg_billing)


def billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return reports.billing_reconciliation(m.stg_billing, m.stg_appointments)


def stale_scheduled_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stale_scheduled_appointments(_model(spark, tables_dir).stg_appointments)


# patients -------------------------------------------------------------------------------
def latest_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.latest_patients(read_source(spark, tables_dir, schemas.PATIENTS))


def patient_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.patient_history_scd2(read_source(spark, tables_dir, schemas.PATIENTS))


def patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.patient_identity_clusters(_model(spark, tables_dir).stg_patients)


# notes --------------------------------------------------------------------------------------
def parse_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.parse_temporal(read_source(spark, tables_dir, schemas.CLINICIAN_NOTES))


def notes_with_contact_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.notes_with_contact_details(_model(spark, tables_dir).stg_clinician_notes)


def notes_redacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.notes_redacted(_model(spark, tables_dir).stg_clinician_notes)


# deliveries and load rules ----------------------------------------------------------------
def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.high_water_marks(_landings(spark, tables_dir))


def filter_incremental(spark: SparkSession, tables_dir: str,
                       mark=DEFAULT_FILTER_MARK) -> DataFrame:
    from somnus.operators.incremental import filter_incremental as rule
    return rule(read_source(spark, tables_dir, schemas.APPOINTMENTS), "created_at", mark)


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    studies = read_source(spark, tables_dir, schemas.SLEEP_STUDIES)
    return raw.nan_to_null(studies, schemas.SLEEP_STUDIES.score_columns)


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    landings = {t.name: read_source(spark, tables_dir, t, with_delivery=False) for t in schemas.ALL_SOURCES}
    warehouse = loads.Warehouse(spark, run_folder(spark, "conform"))
    return loads.refuse_violations(warehouse, landings, {name: f"{tables_dir}/{name}.parquet" for name in landings})


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.duplicate_deliveries(_landings(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_arrivals(_landings(spark, tables_dir))


# audit log ------------------------------------------------------------------------------------
def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.load_summary(_model(spark, tables_dir).ingestion_log)


def ingestion_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.ingestion_failure_report(_model(spark, tables_dir).ingestion_log)


# checks ----------------------------------------------------------------------------------------
def _lazy_models(model: ClinicModel) -> dict:
    """Model plans without materialising them, for checks that read each model once:
    only the checked columns are computed."""
    return {name: model.model(name) for name in model.STAGING_VIEWS + model.ANALYTICS_TABLES}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(_lazy_models(_model(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_unique(_lazy_models(_model(spark, tables_dir)))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_accepted_values(_lazy_models(_model(spark, tables_dir)))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_relationships(_lazy_models(_model(spark, tables_dir)))


def check_no_future_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_no_future_appointments(_model(spark, tables_dir).fct_appointments)


def check_rates_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_rates_in_range(_model(spark, tables_dir).mart_clinic_monthly_metrics)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.quality_report(published_models(ClinicModel(spark, tables_dir, store_marks=True)))


# publishing --------------------------------------------------------------------------------------
def build_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish staging views and rebuild the analytics tables in a fresh warehouse folder."""
    from somnus.plans.loads import Warehouse, build_analytics as build
    wh = Warehouse(spark, run_folder(spark, "build-analytics"))
    return build(ClinicModel(spark, tables_dir, store_marks=True), wh)


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the facts and billing with a layout that lets date, clinic and month filters skip files."""
    from somnus.plans.loads import clustered_write as write
    m = _model(spark, tables_dir)
    return write(m.fct_appointments, m.fct_sleep_studies, m.stg_billing,
                 run_folder(spark, "clustered-write"))


# models and text similarity ------------------------------------------------------------------------
def no_show_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import models
    m = _model(spark, tables_dir)
    people = patients.latest_patients(read_source(spark, tables_dir, schemas.PATIENTS))
    return models.no_show_model(m.stg_appointments, people)


def severity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import models
    return models.severity_model(_model(spark, tables_dir).stg_sleep_studies)


def note_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes.note_near_duplicates(_model(spark, tables_dir).stg_clinician_notes)


# further operational reports ---------------------------------------------------------------------
def billing_lag_by_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from service to billing per clinic and service month."""
    return reports.billing_lag_by_clinic(_model(spark, tables_dir).stg_billing)


def clinician_follow_up_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed visits per clinician and month and the share followed up within 30 days."""
    m = _model(spark, tables_dir)
    return reports.clinician_follow_up_compliance(m.fct_appointments, m.dim_clinicians)


def pending_study_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sleep studies still waiting for their report on the as-of date."""
    return reports.pending_study_reports(_model(spark, tables_dir).fct_sleep_studies)


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's visits, studies, notes and bills as one numbered sequence."""
    m = _model(spark, tables_dir)
    return reports.patient_timeline(m.stg_appointments, m.stg_sleep_studies, m.stg_clinician_notes, m.stg_billing)


def visits_outside_home_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed visits of each home clinic's patients per month, and how many were elsewhere."""
    m = _model(spark, tables_dir)
    return reports.visits_outside_home_clinic(m.stg_appointments, patient_history_scd2(spark, tables_dir), m.dim_clinics)


def restated_clinic_months(spark: SparkSession, tables_dir: str, reported_at="2024-09-01 00:00:00",
                           now_at="2024-10-01 00:00:00") -> DataFrame:
    """Clinic and month counts that deliveries after ``reported_at`` have changed."""
    reported, now = (PastModel(spark, tables_dir, t).mart_clinic_monthly_metrics for t in (reported_at, now_at))
    return metrics.restated_clinic_months(reported, now, reported_at)


# planning ------------------------------------------------------------------------------------------
def clinic_capacity_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked minutes against available clinician minutes per clinic and week."""
    return scheduling.clinic_capacity_utilization(_model(spark, tables_dir).stg_appointments,
                                                  scheduling.read_schedules(spark, tables_dir))


def apply_appointment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current appointments, with the change feed taken in as a stream."""
    from somnus.streaming import changes
    staged = _model(spark, tables_dir).stg_appointments
    ledger = changes.follow_changes(spark, tables_dir, staged, run_folder(spark, "appointment-changes"))
    return changes.current_appointments(staged, ledger)


def stream_unanswered_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reminders that no patient answered within a day, with the change feed taken in as a stream."""
    from somnus.streaming import reminders
    ledger = reminders.stream_unanswered_reminders(
        spark, reminders.appointment_change_feed(tables_dir), stored(_model(spark, tables_dir).stg_appointments, "visits"),
        run_folder(spark, "unanswered-reminders"))
    return ledger.read("unanswered", reminders.UNANSWERED_SCHEMA)


def reminder_timing_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of appointments by days from the last reminder to the visit."""
    return scheduling.reminder_timing_effect(apply_appointment_changes(spark, tables_dir),
                                             read_table(spark, tables_dir, "appointment_changes"))


def overbooking_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an overbooking rule would have done at each clinic on each past day."""
    return scheduling.overbooking_backtest(apply_appointment_changes(spark, tables_dir))


def appointment_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected appointments of each clinic in the coming quarter's weeks."""
    return scheduling.appointment_demand_forecast(_model(spark, tables_dir).stg_appointments)


def plan_overdue_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots of the next two weeks for patients whose follow-up is overdue."""
    return scheduling.plan_overdue_followups(care_gaps(spark, tables_dir), apply_appointment_changes(spark, tables_dir),
                                             scheduling.read_schedules(spark, tables_dir))


def source_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the delivered columns change from month to month."""
    return drift.source_drift_report(_landings(spark, tables_dir))


# therapy ---------------------------------------------------------------------------------------------------
def therapy_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apnea severity before and after the start of therapy, per clinic."""
    m = _model(spark, tables_dir)
    return therapy.therapy_outcome(m.stg_sleep_studies, m.stg_appointments)


def therapy_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each clinic's therapy patients keep attending."""
    return therapy.therapy_persistence(_model(spark, tables_dir).stg_appointments)


# repairs and extracts ----------------------------------------------------------------------------------
def backfill_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all deliveries, then append the rows that the load rule lost."""
    warehouse = loads.Warehouse(spark, run_folder(spark, "backfill"))
    landings = _landings(spark, tables_dir)
    files = {name: f"{tables_dir}/{name}.parquet" for name in landings}
    loads.record(warehouse, [loads.ingest_incremental(warehouse, schemas.BY_NAME[name], landing, files[name], parse_once=False)
                             for name, landing in landings.items()])
    return repair.backfill_late_rows(warehouse, landings, files)


def deidentified_study_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sleep studies for research, without patients of rare profiles."""
    m = _model(spark, tables_dir)
    return extracts.deidentified_study_extract(
        m.stg_sleep_studies, latest_patients(spark, tables_dir), m.landing(schemas.CLINICS, with_delivery=False))


def clinic_scoped_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every clinic's own rows of the analytics tables, masked for the clinic role."""
    return extracts.clinic_scoped_extracts(published_models(_model(spark, tables_dir)),
                                           run_folder(spark, "clinic-extracts"), DEFAULT_ROLE)


# building blocks on their own ------------------------------------------------------------------------
def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every landing table as a view and read one back by name."""
    from somnus.sources.landing import register_views
    register_views(spark, tables_dir)
    return spark.table("appointments")


def drop_optional_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.without_optional_columns(read_source(spark, tables_dir,
                                                                schemas.APPOINTMENTS))


def stamp_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clinic lookup as stored by a full refresh: every row stamped with the load time."""
    return _model(spark, tables_dir).raw("clinics")


def materialize_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the KPI mart as a fully replaced table and read the published table back."""
    from somnus.operators.sinks import VersionedTable
    table = VersionedTable(spark, f"{run_folder(spark, 'materialize')}/mart_clinic_monthly_metrics")
    table.replace(_model(spark, tables_dir).mart_clinic_monthly_metrics, skip_empty=False,
                  sort_within=["clinic_id", "month_date"])
    return table.read()


def dimension_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    m = _model(spark, tables_dir)
    return building_blocks.key_lookups(m.stg_appointments, m.dim_patients)


def inner_join_clinics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    m = _model(spark, tables_dir)
    return building_blocks.billing_with_known_clinics(m.stg_billing, m.dim_clinics)


def spine_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.aligned_measures(_model(spark, tables_dir))


def clinic_month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.clinic_month_spine(_model(spark, tables_dir))


def guarded_kpi_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.guarded_rates(_model(spark, tables_dir))


def order_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart in its published order: clinic id, then month with nulls last."""
    return _model(spark, tables_dir).mart_clinic_monthly_metrics


def follow_up_within_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.follow_up_flags(_lead(_model(spark, tables_dir).stg_appointments))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.surrogate_keys(_model(spark, tables_dir).stg_appointments)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.normalized_text(_model(spark, tables_dir).raw("appointments"))


def default_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    m = _model(spark, tables_dir)
    return building_blocks.default_nulls(m.raw("appointments"), m.raw("patients"))


def full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.full_names(_model(spark, tables_dir).stg_patients)


def hash_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.contact_hashes(_model(spark, tables_dir).stg_patients).select(
        "patient_id", "email", "email_hash")


def hash_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.contact_hashes(_model(spark, tables_dir).stg_patients).select(
        "patient_id", "phone", "phone_hash")


def age_in_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    m = _model(spark, tables_dir)
    return building_blocks.ages(m.stg_patients, m.as_of)


def days_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.report_days(_model(spark, tables_dir).stg_sleep_studies)


def month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.month_starts(_model(spark, tables_dir).stg_appointments).drop("month_year")


def month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.month_starts(_model(spark, tables_dir).stg_appointments)


def status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.status_flags(_model(spark, tables_dir).stg_appointments)


def severity_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.severity_bands(_model(spark, tables_dir).stg_sleep_studies)


def active_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    m = _model(spark, tables_dir)
    return building_blocks.active_flags(m.raw("clinics"), m.raw("clinicians"))


def build_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    from somnus.plans import building_blocks
    m = _model(spark, tables_dir)
    return building_blocks.build_stamps(m.dim_clinics, m.run_ts)


def mask_string(spark: SparkSession, tables_dir: str, role=DEFAULT_ROLE) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.masked_values(_model(spark, tables_dir).dim_patients, role).select(
        "patient_sk", "email_hash", "phone_hash")


def mask_date(spark: SparkSession, tables_dir: str, role=DEFAULT_ROLE) -> DataFrame:
    from somnus.plans import building_blocks
    return building_blocks.masked_values(_model(spark, tables_dir).dim_patients, role).select(
        "patient_sk", "date_of_birth")
