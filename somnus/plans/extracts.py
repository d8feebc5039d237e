"""Extracts that leave the warehouse: research data without identities, and each clinic's own tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from somnus.functions.clinical import severity_category
from somnus.functions.dates import age_in_years
from somnus.functions.rates import round_half_up
from somnus.plans.masking import masked_dim_patients

PROFILE = ["age_band", "gender", "province"]
CLINIC_TABLES = ("dim_clinics", "dim_clinicians", "dim_patients", "fct_appointments", "fct_sleep_studies",
                 "mart_clinic_monthly_metrics")


def deidentified_study_extract(studies: DataFrame, patients: DataFrame, clinics: DataFrame, k: int = 10) -> DataFrame:
    """Completed sleep studies of patients whose profile at least ``k`` patients share.

    A profile is an age band of ten years at the study, the gender and the
    clinic's province; nulls count as values.  Of a study's versions the latest
    counts.  No id and no exact date is released.
    """
    content = ["patient_id", "clinic_id", "study_date", "study_type", "ahi_score", "spo2_nadir"]
    done = studies.where("status = 'completed' and study_date is not null").join(
        patients.select("patient_id", "date_of_birth", "gender"), "patient_id")
    latest = (done.groupBy("study_id").agg(F.max(F.struct("created_at", *content, "date_of_birth", "gender")).alias("s"))
              .select("s.*"))
    provinces = (clinics.groupBy("clinic_id").agg(F.min(F.upper(F.trim("province"))).alias("province")))
    day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    # completed years: the birthday of the study's year has been
    age = age_in_years("date_of_birth", "study_date") - (day("study_date") < day("date_of_birth")).cast("int")
    decade = F.floor(age / 10).cast("int") * 10
    band = (F.when(F.col("date_of_birth") > F.col("study_date"), None).when(age >= 90, "90+")
            .when(age >= 0, F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))))
    profiled = latest.join(provinces, "clinic_id", "left").withColumn("age_band", band)
    # patients are counted once per profile before profiles are compared
    sizes = profiled.select("patient_id", *PROFILE).distinct().groupBy(*PROFILE).count().where(F.col("count") >= k)
    same = reduce(lambda a, b: a & b, [profiled[c].eqNullSafe(sizes[c]) for c in PROFILE])
    return profiled.join(sizes, same, "left_semi").select(
        *PROFILE, F.year("study_date").cast("long").alias("study_year"), "study_type",
        severity_category("ahi_score").alias("severity_category"),
        *[round_half_up(c, 0).cast("long").alias(c) for c in ("ahi_score", "spo2_nadir")])


def clinic_scoped_extracts(tables: dict, root: str, role: str) -> DataFrame:
    """Write each clinic's rows of every table to a folder of its own; rows per clinic and table.

    ``tables`` maps the names of ``CLINIC_TABLES`` to DataFrames.  A table is
    written once, split by clinic (``<root>/<table>/clinic=<key>``); a busy
    clinic is written by several tasks.  Patients are masked as ``role`` sees
    them.  Rows without a clinic are in no extract.
    """
    counts = []
    for name in CLINIC_TABLES:
        rows = masked_dim_patients(tables[name], role) if name == "dim_patients" else tables[name]
        scoped = rows.where("clinic_sk is not null").withColumn("clinic", F.col("clinic_sk"))
        scoped.hint("rebalance", "clinic").write.partitionBy("clinic").parquet(f"{root}/{name}")
        written = rows.sparkSession.read.schema(scoped.schema).parquet(f"{root}/{name}")
        counts.append(written.groupBy("clinic_sk").count().select(F.lit(name).alias("table_name"), "clinic_sk", "count"))
    clinics = tables["dim_clinics"].select("clinic_id", "clinic_sk").distinct().withColumn(
        "table_name", F.explode(F.array(*map(F.lit, CLINIC_TABLES))))
    return (clinics.join(reduce(DataFrame.unionByName, counts), ["clinic_sk", "table_name"], "left")
            .select("clinic_id", "table_name", F.coalesce("count", F.lit(0)).cast("long").alias("row_count")))
