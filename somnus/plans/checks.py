"""Data-quality checks on the published models.

Each check kind returns its violations as a DataFrame; ``quality_report``
evaluates all 73 declared instances and reports the failure count of each.
Not-null checks of one model share a single aggregation pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from somnus.functions.dates import date_lit

DEFAULT_AS_OF = "2024-10-01"

# Columns each model declares never null.
NOT_NULL = (
    ("stg_patients", ("patient_id", "clinic_id", "date_of_birth")),
    ("stg_appointments", ("appointment_id", "patient_id", "clinic_id", "appointment_date")),
    ("stg_sleep_studies", ("study_id", "patient_id")),
    ("stg_clinician_notes", ("note_id", "patient_id", "clinician_id")),
    ("stg_billing", ("billing_id", "patient_id", "amount")),
    ("dim_patients", ("patient_sk", "patient_id", "clinic_sk", "date_of_birth")),
    ("dim_clinics", ("clinic_sk", "clinic_id", "clinic_name")),
    ("dim_clinicians", ("clinician_sk", "clinician_id", "clinic_sk")),
    ("fct_appointments", ("appointment_sk", "appointment_id", "patient_sk", "clinic_sk",
                          "clinician_sk", "appointment_date", "status", "is_completed",
                          "has_follow_up_within_30d")),
    ("fct_sleep_studies", ("study_sk", "study_id", "patient_sk", "clinic_sk",
                           "severity_category")),
    ("mart_clinic_monthly_metrics", ("clinic_sk", "clinic_id", "month_date")),
)

# Columns each model declares unique.
UNIQUE = (
    ("stg_patients", "patient_id"), ("stg_appointments", "appointment_id"),
    ("stg_sleep_studies", "study_id"), ("stg_clinician_notes", "note_id"),
    ("stg_billing", "billing_id"), ("dim_patients", "patient_sk"), ("dim_patients", "patient_id"),
    ("dim_clinics", "clinic_sk"), ("dim_clinics", "clinic_id"),
    ("dim_clinicians", "clinician_sk"), ("dim_clinicians", "clinician_id"),
    ("fct_appointments", "appointment_sk"), ("fct_appointments", "appointment_id"),
    ("fct_sleep_studies", "study_sk"), ("fct_sleep_studies", "study_id"),
)

# Coded columns and their allowed values.
ACCEPTED_VALUES = (
    ("stg_patients", "gender", ("M", "F", "OTHER")),
    ("stg_appointments", "status", ("scheduled", "completed", "cancelled", "no_show")),
    ("stg_sleep_studies", "study_type", ("polysomnography", "home_sleep_test")),
    ("stg_sleep_studies", "status", ("pending", "completed", "failed")),
    ("stg_billing", "billing_status", ("pending", "approved", "denied", "paid")),
    ("dim_patients", "gender", ("M", "F", "OTHER")),
    ("fct_appointments", "status", ("scheduled", "completed", "cancelled", "no_show")),
    ("fct_sleep_studies", "severity_category", ("normal", "mild", "moderate", "severe", "unknown")),
)

# Child key -> parent key (same column name in the parent dimension).
RELATIONSHIPS = (
    ("dim_patients", "clinic_sk", "dim_clinics"),
    ("dim_clinicians", "clinic_sk", "dim_clinics"),
    ("fct_appointments", "patient_sk", "dim_patients"),
    ("fct_appointments", "clinic_sk", "dim_clinics"),
    ("fct_sleep_studies", "patient_sk", "dim_patients"),
    ("fct_sleep_studies", "clinic_sk", "dim_clinics"),
)

RATE_COLUMNS = ("appointment_completion_rate", "study_completion_rate", "followup_compliance_rate")


def check_not_null(models: dict) -> DataFrame:
    parts = []
    for model, cols in NOT_NULL:
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                               F.col(c).cast("long").alias("failures"))
                                      for c in cols]))
        parts.append(counts.select(F.lit(model).alias("model"), stacked.alias("s"))
                     .select("model", "s.column", "s.failures"))
    return reduce(DataFrame.unionByName, parts)


def _values(models: dict, instances) -> DataFrame:
    """(model, column, value) for every non-null value of the listed columns; each model is read once."""
    columns = {}
    for model, column in instances:
        columns.setdefault(model, []).append(column)
    parts = [models[m].select(F.lit(m).alias("model"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cs]))).where("value is not null")
        for m, cs in columns.items()]
    return reduce(DataFrame.unionByName, parts)


def check_unique(models: dict) -> DataFrame:
    """Repeated values of every declared unique column, in one aggregation."""
    return (_values(models, UNIQUE).groupBy("model", "column", "value")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def check_accepted_values(models: dict) -> DataFrame:
    """Off-list values of every coded column, in one aggregation."""
    parts = [models[m].where(F.col(c).isNotNull() & ~F.col(c).isin(*values))
             .select(F.lit(m).alias("model"), F.lit(c).alias("column"),
                     F.col(c).cast("string").alias("value"))
             for m, c, values in ACCEPTED_VALUES]
    return (reduce(DataFrame.unionByName, parts).groupBy("model", "column", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def check_relationships(models: dict) -> DataFrame:
    """Child keys without a parent row, all instances in one anti-join."""
    parent_of = F.create_map(*[F.lit(v) for child, col, parent in RELATIONSHIPS for v in (f"{child}.{col}", parent)])
    children = _values(models, [(child, col) for child, col, _ in RELATIONSHIPS]).withColumn(
        "parent", parent_of[F.concat_ws(".", "model", "column")])
    parents = (_values(models, sorted({(parent, col) for _, col, parent in RELATIONSHIPS}))
               .withColumnRenamed("model", "parent").distinct())
    counted = children.groupBy("model", "column", "parent", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    return (counted.join(parents, ["parent", "column", "value"], "left_anti")
            .select("model", "column", "value", "rows"))


def check_no_future_appointments(fct_appointments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return (fct_appointments.where(F.col("appointment_date") > date_lit(as_of))
            .select("appointment_id", "appointment_date", "status",
                    date_lit(as_of).alias("as_of")))


def check_rates_in_range(mart: DataFrame) -> DataFrame:
    outside = reduce(lambda a, b: a | b,
                     [F.coalesce(~F.col(c).between(0, 1), F.lit(False)) for c in RATE_COLUMNS])
    return mart.where(outside).select("clinic_id", "month_year", *RATE_COLUMNS)


INSTANCE_SCHEMA = T.StructType([T.StructField("model", T.StringType()),
                                T.StructField("column", T.StringType()),
                                T.StructField("check", T.StringType())])


def _instance_rows() -> list:
    rows = [(m, c, "not_null") for m, cols in NOT_NULL for c in cols]
    rows += [(m, c, "unique") for m, c in UNIQUE]
    rows += [(m, c, "accepted_values") for m, c, _ in ACCEPTED_VALUES]
    rows += [(m, c, "relationships") for m, c, _ in RELATIONSHIPS]
    rows += [("fct_appointments", None, "no_future_appointments"),
             ("mart_clinic_monthly_metrics", None, "rates_in_range")]
    return rows


def instance_count() -> int:
    return len(_instance_rows())


def declared_instances(spark: SparkSession) -> DataFrame:
    """The 73 declared check instances (a fixed list of rule definitions)."""
    return spark.createDataFrame(_instance_rows(), INSTANCE_SCHEMA)


def quality_report(models: dict, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per check instance: failures = rows that instance's own check returns."""
    spark = models["dim_clinics"].sparkSession
    not_null = check_not_null(models).select("model", "column", F.lit("not_null").alias("check"),
                                             "failures")

    def counted(df, kind):
        return (df.groupBy("model", "column").agg(F.count(F.lit(1)).alias("failures"))
                .withColumn("check", F.lit(kind)))

    singles = [
        check_no_future_appointments(models["fct_appointments"], as_of)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("fct_appointments").alias("model"), F.lit(None).cast("string").alias("column"),
                F.lit("no_future_appointments").alias("check"), "failures"),
        check_rates_in_range(models["mart_clinic_monthly_metrics"])
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("mart_clinic_monthly_metrics").alias("model"),
                F.lit(None).cast("string").alias("column"), F.lit("rates_in_range").alias("check"),
                "failures"),
    ]
    found = reduce(DataFrame.unionByName, [
        not_null, counted(check_unique(models), "unique"),
        counted(check_accepted_values(models), "accepted_values"),
        counted(check_relationships(models), "relationships"), *singles])
    keys = ["model", "column", "check"]
    inst = declared_instances(spark)
    joined = inst.alias("i").join(found.alias("f"),
                                  [F.col(f"i.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys],
                                  "left")
    failures = F.coalesce(F.col("f.failures"), F.lit(0)).cast("long")
    return joined.select(F.col("i.model").alias("model"), F.col("i.column").alias("column"),
                         F.col("i.check").alias("check"), failures.alias("failures"),
                         (failures == 0).alias("passed"))
