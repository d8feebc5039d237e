"""Predictive models trained with Spark ML on the staged tables.

* No-show risk at booking time: logistic regression on appointment type,
  clinic, booking lead time, patient age and gender, and the patient's own
  earlier outcomes (counted only over visits dated before the scored one).
* Apnea severity band from oximetry when the full index is missing: a random
  forest on ODI, SpO2 nadir, study type and clinic.

Training and scoring are distributed; the per-patient history is reduced to
one row per patient and date before its window, so a placeholder patient
with many visits adds one row per day to the ordered step.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from somnus.functions.clinical import SEVERE, SEVERITY_BANDS
from somnus.functions.dates import date_lit
from somnus.session import stored

TRAIN_BEFORE = "2024-07-01"
SCORE_UNTIL = "2024-09-30"
CLINIC_PRIOR = 20  # studies' worth of the overall mean in each clinic's mean
SEVERITY_LABELS = [b for b, _ in SEVERITY_BANDS] + [SEVERE]


def _one_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """Any one row per id, chosen deterministically."""
    cols = [c for c in df.columns if c != id_col]
    return (df.groupBy(id_col).agg(F.min(F.struct(*cols)).alias("r"))
            .select(id_col, *[F.col(f"r.{c}").alias(c) for c in cols]))


def no_show_cases(stg_appointments: DataFrame, latest_patients: DataFrame) -> DataFrame:
    base = stg_appointments.where(F.col("status").isin("completed", "no_show")
                                  & F.col("appointment_date").isNotNull()
                                  & F.col("created_at").isNotNull())
    cases = _one_per_id(base.select("appointment_id", "patient_id", "clinic_id",
                                    "appointment_type", "appointment_date", "created_at",
                                    "status"), "appointment_id")
    # earlier outcomes of the same patient, per date, then a window over dates
    day = (cases.where(F.col("patient_id").isNotNull())
           .groupBy("patient_id", "appointment_date")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.count_if(F.col("status") == "no_show").alias("_ns")))
    before = (Window.partitionBy("patient_id").orderBy("appointment_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    history = day.select("patient_id", "appointment_date",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("prior_visits"),
                         F.coalesce(F.sum("_ns").over(before), F.lit(0)).alias("prior_no_shows"))
    people = latest_patients.select("patient_id", "date_of_birth", "gender")
    out = (cases.join(history, ["patient_id", "appointment_date"], "left")
           .join(people, "patient_id", "left"))
    lead = F.datediff("appointment_date", F.to_date("created_at"))
    prior = F.coalesce(F.col("prior_visits"), F.lit(0)).cast("double")
    prior_ns = F.coalesce(F.col("prior_no_shows"), F.lit(0)).cast("double")
    return out.select(
        "appointment_id", "appointment_date",
        F.coalesce("appointment_type", F.lit("unknown")).alias("appointment_type"),
        F.coalesce("clinic_id", F.lit("unknown")).alias("clinic_id"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        lead.cast("double").alias("lead_days"),
        F.log1p(F.greatest(lead, F.lit(0)).cast("double")).alias("log_lead"),
        F.coalesce((F.year("appointment_date") - F.year("date_of_birth")).cast("double"),
                   F.lit(50.0)).alias("age"),
        F.log1p(prior).alias("log_prior_visits"),
        ((prior_ns + F.lit(0.3)) / (prior + F.lit(1.0))).alias("prior_no_show_rate"),
        (F.col("status") == "no_show").cast("double").alias("label"))


def no_show_model(stg_appointments: DataFrame, latest_patients: DataFrame,
                  train_before=TRAIN_BEFORE, score_until=SCORE_UNTIL) -> DataFrame:
    # every step of the pipeline reads the cases again
    cases = stored(no_show_cases(stg_appointments, latest_patients), "no-show-cases")
    train = cases.where(F.col("appointment_date") < date_lit(train_before))
    score = cases.where(F.col("appointment_date").between(date_lit(train_before),
                                                          date_lit(score_until)))
    cats = ["appointment_type", "clinic_id", "gender"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                                outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_oh" for c in cats] + ["lead_days", "log_lead", "age",
                                               "log_prior_visits", "prior_no_show_rate"],
        outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                     regParam=0.001, standardization=True))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("appointment_id",
                         vector_to_array("probability")[1].alias("no_show_probability"))


def severity_cases(stg_sleep_studies: DataFrame) -> DataFrame:
    usable = (F.col("status") == "completed") & F.col("study_date").isNotNull()
    for c in ("ahi_score", "odi_score", "spo2_nadir"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    cases = _one_per_id(stg_sleep_studies.where(usable).select(
        "study_id", "study_date", "study_type", "clinic_id", "ahi_score", "odi_score",
        "spo2_nadir"), "study_id")
    band = F.when(F.col("ahi_score") < 5, 0.0).when(F.col("ahi_score") < 15, 1.0) \
        .when(F.col("ahi_score") < 30, 2.0).otherwise(3.0)
    return cases.select("study_id", "study_date",
                        F.coalesce("study_type", F.lit("unknown")).alias("study_type"),
                        F.coalesce("clinic_id", F.lit("unknown")).alias("clinic_id"),
                        "odi_score", "spo2_nadir", band.alias("label"))


def severity_model(stg_sleep_studies: DataFrame, train_before=TRAIN_BEFORE) -> DataFrame:
    cases = severity_cases(stg_sleep_studies)
    train = cases.where(F.col("study_date") < date_lit(train_before))
    score = cases.where(F.col("study_date") >= date_lit(train_before))
    # a clinic enters as the mean band of its training studies, drawn towards the overall
    # mean when it has few, so the number of clinics is no limit
    overall = train.agg(F.mean("label")).first()[0] or 0.0
    clinics = train.groupBy("clinic_id").agg(
        ((F.sum("label") + CLINIC_PRIOR * overall) / (F.count("label") + CLINIC_PRIOR)).alias("clinic_mean"))

    def with_clinic(df: DataFrame) -> DataFrame:
        return df.join(clinics, "clinic_id", "left").fillna(overall, ["clinic_mean"])

    train, score = with_clinic(train), with_clinic(score)
    stages = [StringIndexer(inputCol="study_type", outputCol="study_type_ix", handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=["odi_score", "spo2_nadir", "study_type_ix",
                                             "clinic_mean"], outputCol="features"))
    stages.append(RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                         maxDepth=8, seed=7))
    model = Pipeline(stages=stages).fit(train)
    labels = F.array(*[F.lit(b) for b in SEVERITY_LABELS])
    return (model.transform(score)
            .select("study_id", F.element_at(labels, F.col("prediction").cast("int") + 1)
                    .alias("predicted_severity")))
