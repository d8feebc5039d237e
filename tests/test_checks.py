"""Every kind of data check must be seen to fail on injected faults."""

import datetime as dt

from pyspark.sql import functions as F

from somnus.plans import checks
from somnus.plans.model import ClinicModel


def models_with_faults(spark, root):
    m = ClinicModel(spark, root)
    models = {name: m.model(name) for name in m.STAGING_VIEWS + m.ANALYTICS_TABLES}
    clinics = models["dim_clinics"]
    # a repeated clinic row, a null clinic name and an orphan clinician key (made-up faults)
    models["dim_clinics"] = clinics.unionByName(clinics.limit(1)).withColumn(
        "clinic_name", F.when(F.col("clinic_id") == F.lit("CL0102"), None).otherwise(F.col("clinic_name")))
    models["dim_clinicians"] = models["dim_clinicians"].withColumn(
        "clinic_sk", F.when(F.col("clinician_id") == F.col("clinician_id"), F.lit("orphan")))
    models["stg_billing"] = models["stg_billing"].withColumn("billing_status", F.lit("PAID?"))
    models["mart_clinic_monthly_metrics"] = models["mart_clinic_monthly_metrics"].withColumn(
        "study_completion_rate", F.lit(1.5))
    return models


def test_checks_fail_on_injected_faults(spark, data_root):
    models = models_with_faults(spark, f"{data_root}/sf0.001")
    report = {(r["model"], r["column"], r["check"]): r for r in
              checks.quality_report(models, "2024-10-01").collect()}
    assert len(report) == 73
    assert report[("dim_clinics", "clinic_name", "not_null")]["failures"] >= 1
    assert report[("dim_clinics", "clinic_id", "unique")]["failures"] == 1
    assert report[("dim_clinicians", "clinic_sk", "relationships")]["failures"] == 1
    assert report[("stg_billing", "billing_status", "accepted_values")]["failures"] == 1
    assert not report[("mart_clinic_monthly_metrics", None, "rates_in_range")]["passed"]
    assert not report[("fct_appointments", None, "no_future_appointments")]["passed"]


def test_future_appointments_strictly_after_as_of(spark):
    rows = [("a", dt.date(2024, 10, 1), "scheduled"), ("b", dt.date(2024, 10, 2), "completed"),
            ("c", None, "scheduled")]
    fct = spark.createDataFrame(rows, "appointment_id string, appointment_date date, status string")
    got = checks.check_no_future_appointments(fct, "2024-10-01").collect()
    assert [(r["appointment_id"], r["as_of"]) for r in got] == [("b", dt.date(2024, 10, 1))]


def test_unique_and_accepted_values_on_odd_data(spark, data_root):
    m = ClinicModel(spark, f"{data_root}/odd")
    models = {name: m.model(name) for name in m.STAGING_VIEWS + m.ANALYTICS_TABLES}
    dup = checks.check_unique(models).where("model = 'stg_appointments'").collect()
    expected = (models["stg_appointments"].groupBy("appointment_id").count()
                .where("count > 1").count())
    assert len(dup) == expected
