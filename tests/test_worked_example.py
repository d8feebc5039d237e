"""A hand-worked example of the whole model, from raw rows to the mart."""

import datetime as dt

from somnus import schemas
from somnus.plans import metrics, staging, star
from somnus.plans.raw import raw_snapshot


def d(s):
    return dt.date.fromisoformat(s)


def t(s):
    return dt.datetime.fromisoformat(s)


def build(spark):
    clinics = spark.createDataFrame(
        [("cln1", "One", "A", "ON"), ("cln2", "Two", "B", "QC")], schemas.CLINICS.landing_schema)
    patients = spark.createDataFrame(
        [(f"pat{i}", "F", "L", d("1980-01-01"), "F", None, None, "cln1", True,
          t("2023-01-01 00:00:00"), t("2023-01-01 00:00:00")) for i in range(1, 5)],
        schemas.PATIENTS.landing_schema)
    appts = spark.createDataFrame([
        ("apt1", "pat1", "cln1", None, d("2024-01-10"), "follow_up", " Completed ", None),
        ("apt2", "pat1", "cln1", None, d("2024-02-09"), "follow_up", "cancelled", 30),
        ("apt3", "pat1", "cln1", None, d("2024-03-11"), "follow_up", "completed", 30),
        ("apt4", "pat2", "cln1", None, d("2024-01-20"), "follow_up", "completed", 30),
        ("apt5", "pat2", "cln1", None, d("2024-01-20"), "follow_up", "no_show", 30),
        ("apt6", "pat3", "cln9", None, d("2024-01-05"), "follow_up", "completed", 30),
        ("apt7", "pat4", "cln1", None, d("2024-01-31"), "follow_up", "completed", 30),
    ], "appointment_id string, patient_id string, clinic_id string, clinician_id string, "
       "appointment_date date, appointment_type string, status string, duration_minutes long")
    appts = appts.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS created_at")
    studies = spark.createDataFrame([
        ("stu1", "pat1", "cln1", None, d("2024-01-15"), "polysomnography", "completed", 5.0,
         None, None, t("2024-01-18 00:01:00"), None),
        ("stu2", "pat2", "cln1", None, d("2024-01-16"), "polysomnography", "failed", None,
         None, None, None, None),
        ("stu3", "pat3", "cln2", None, d("2024-04-01"), "polysomnography", "completed", 30.0,
         None, None, t("2024-04-01 23:59:00"), None),
    ], schemas.SLEEP_STUDIES.landing_schema)
    bills = spark.createDataFrame([
        (f"bil{i}", "p", "cln1", None, d(sd), None, None, amt, None, st, None, None)
        for i, sd, amt, st in [(1, "2024-01-10", 100.0, "paid"), (2, "2024-01-20", 50.25, " Approved"),
                               (3, "2024-01-31", 75.0, "denied"), (4, "2024-01-31", -20.0, "paid"),
                               (5, "2024-05-02", 200.0, "paid")]], schemas.BILLING.landing_schema)
    dim_c = star.dim_clinics(raw_snapshot(clinics, schemas.CLINICS))
    clinicians = spark.createDataFrame([], schemas.CLINICIANS.landing_schema)
    dim_d = star.dim_clinicians(raw_snapshot(clinicians, schemas.CLINICIANS), dim_c)
    dim_p = star.dim_patients(staging.stg_patients(patients), dim_c)
    fa = star.fct_appointments(staging.stg_appointments(appts), dim_p, dim_c, dim_d)
    fs = star.fct_sleep_studies(staging.stg_sleep_studies(studies), dim_p, dim_c, dim_d)
    sb = staging.stg_billing(raw_snapshot(bills, schemas.BILLING))
    mart = metrics.mart_clinic_monthly_metrics(
        metrics.monthly_appointment_counts(fa), metrics.monthly_study_counts(fs),
        metrics.monthly_billing_totals(sb, dim_c), dim_c)
    return fa, fs, mart


def test_fact_follow_up_gaps(spark):
    fa, fs, _ = build(spark)
    got = {r["appointment_id"]: (r["days_to_next_appointment"], r["has_follow_up_within_30d"])
           for r in fa.collect()}
    assert got == {"apt1": (30, True), "apt2": (31, False), "apt3": (None, False),
                   "apt4": (0, True), "apt5": (None, False), "apt6": (None, False),
                   "apt7": (None, False)}
    studies = {r["study_id"]: (r["severity_category"], r["days_to_report"]) for r in fs.collect()}
    assert studies == {"stu1": ("mild", 3), "stu2": ("unknown", None), "stu3": ("severe", 0)}


def test_mart_rows(spark):
    _, _, mart = build(spark)
    got = [(r["clinic_id"], r["month_year"], r["total_appointments"], r["completed_appointments"],
            r["cancelled_appointments"], r["no_show_appointments"], r["appointment_completion_rate"],
            r["total_studies"], r["completed_studies"], r["study_completion_rate"],
            r["patients_with_followup_30d"], r["patients_needing_followup"],
            r["followup_compliance_rate"], r["total_billed_amount"], r["total_collected_amount"])
           for r in mart.collect()]
    assert got == [
        ("cln1", "2024-01", 4, 3, 0, 1, 0.75, 2, 1, 0.5, 2, 3, 0.6667, 225.25, 150.25),
        ("cln1", "2024-02", 1, 0, 1, 0, 0.0, 0, 0, None, 0, 0, None, 0.0, 0.0),
        ("cln1", "2024-03", 1, 1, 0, 0, 1.0, 0, 0, None, 0, 1, 0.0, 0.0, 0.0),
        ("cln2", "2024-04", 0, 0, 0, 0, None, 1, 1, 1.0, 0, 0, None, 0.0, 0.0),
    ]
