"""Clinic-by-month measures and the KPI mart.

Each fact is reduced to (clinic key, month) before the measures are aligned,
so aligning them touches one row per clinic and month, not per visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from somnus.functions.dates import month_label, month_start, ts_lit
from somnus.functions.rates import half_up_ratio, money, round_half_up, to_cents
from somnus.operators.lookup import bounded_broadcast

DEFAULT_RUN_TS = "2024-10-01 06:00:00"
COLLECTED_STATUSES = ("paid", "approved")
LOOKUP_ROWS = 200_000


def monthly_appointment_counts(fct: DataFrame) -> DataFrame:
    """Counts per (clinic_sk, appointment_month); the follow-up measures count visits."""
    completed = F.col("is_completed")
    return (fct.groupBy("clinic_sk", "appointment_month")
            .agg(F.count(F.lit(1)).alias("total_appointments"),
                 F.count_if(completed).alias("completed_appointments"),
                 F.count_if(F.col("status") == "cancelled").alias("cancelled_appointments"),
                 F.count_if(F.col("status") == "no_show").alias("no_show_appointments"),
                 F.count_if(completed & F.col("has_follow_up_within_30d"))
                 .alias("patients_with_followup_30d"),
                 F.count_if(completed).alias("patients_needing_followup")))


def monthly_study_counts(fct: DataFrame) -> DataFrame:
    return (fct.groupBy("clinic_sk", "study_month")
            .agg(F.count(F.lit(1)).alias("total_studies"),
                 F.count_if(F.col("is_completed")).alias("completed_studies")))


def _billing_sums(df: DataFrame, keys) -> DataFrame:
    collected = F.col("billing_status").isin(*COLLECTED_STATUSES)
    return (df.groupBy(*keys)
            .agg(F.sum(money("amount")).alias("_billed"),
                 F.sum(F.when(collected, money("amount")).otherwise(F.lit(0).cast("decimal(18,2)")))
                 .alias("_collected")))


def monthly_billing_totals(stg_billing_df: DataFrame, dim_clinics_df: DataFrame) -> DataFrame:
    """Billed and collected per known clinic and service month (exact to the cent).

    The month is that of service_date, not the typed billing_month text.
    Billing lines of unknown clinics are dropped.
    """
    clinics = bounded_broadcast(dim_clinics_df.select("clinic_id", "clinic_sk"), LOOKUP_ROWS)
    joined = (stg_billing_df.join(clinics, "clinic_id", "inner")
              .withColumn("billing_month", month_start("service_date")))
    sums = _billing_sums(joined, ["clinic_sk", "billing_month"])
    return sums.select("clinic_sk", "billing_month",
                       F.col("_billed").cast("double").alias("total_billed_amount"),
                       F.col("_collected").cast("double").alias("total_collected_amount"))


MART_COLUMNS = [
    "clinic_sk", "clinic_id", "clinic_name", "city", "province", "month_date", "month_year",
    "total_appointments", "completed_appointments", "cancelled_appointments",
    "no_show_appointments", "appointment_completion_rate", "total_studies", "completed_studies",
    "study_completion_rate", "patients_with_followup_30d", "patients_needing_followup",
    "followup_compliance_rate", "total_billed_amount", "total_collected_amount", "built_at"]


def mart_clinic_monthly_metrics(appointment_counts: DataFrame, study_counts: DataFrame,
                                billing_totals: DataFrame, dim_clinics_df: DataFrame,
                                run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per clinic and month with an appointment or a study.

    Months with billing only are not in the spine.  A key whose clinic is
    unknown drops out; measures align on equal (clinic, month), so a null
    month gets zero measures.  Sorted by clinic id, then month (nulls last).
    """
    counts = ["total_appointments", "completed_appointments", "cancelled_appointments",
              "no_show_appointments", "patients_with_followup_30d", "patients_needing_followup",
              "total_studies", "completed_studies"]
    amounts = ["total_billed_amount", "total_collected_amount"]
    in_spine = F.lit(True).alias("in_spine")
    # every measure has one row per key, so stacking the three and summing aligns them in one pass
    stacked = (appointment_counts.withColumnRenamed("appointment_month", "month_date").select("*", in_spine)
               .unionByName(study_counts.withColumnRenamed("study_month", "month_date").select("*", in_spine),
                            allowMissingColumns=True)
               .unionByName(billing_totals.withColumnRenamed("billing_month", "month_date"),
                            allowMissingColumns=True))
    dated = F.col("month_date").isNotNull()
    aligned = (stacked.groupBy("clinic_sk", "month_date")
               .agg(F.max("in_spine").alias("in_spine"), *[F.sum(c).alias(c) for c in counts + amounts])
               .where("in_spine")
               .withColumns({c: F.when(dated, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("long")
                             for c in counts})
               .withColumns({c: F.when(dated, F.coalesce(F.col(c), F.lit(0.0))).otherwise(0.0)
                             for c in amounts}))
    clinics = bounded_broadcast(
        dim_clinics_df.select("clinic_sk", "clinic_id", "clinic_name", "city", "province"),
        LOOKUP_ROWS)
    out = aligned.join(clinics, "clinic_sk", "inner")
    out = out.withColumns({
        "month_year": month_label("month_date"),
        "appointment_completion_rate": half_up_ratio("completed_appointments", "total_appointments"),
        "study_completion_rate": half_up_ratio("completed_studies", "total_studies"),
        "followup_compliance_rate": half_up_ratio("patients_with_followup_30d",
                                                  "patients_needing_followup"),
        "built_at": ts_lit(run_ts),
    })
    return out.select(*MART_COLUMNS).orderBy(F.col("clinic_id").asc_nulls_first(),
                                             F.col("month_date").asc_nulls_last())


def province_monthly_rollup(mart: DataFrame) -> DataFrame:
    """Province-by-month and all-clinic-by-month totals, with rates from summed counts."""
    base = mart.where(F.col("month_date").isNotNull())
    sums = [F.count(F.lit(1)).alias("clinics")] + [
        F.sum(c).cast("long").alias(c) for c in (
            "total_appointments", "completed_appointments", "total_studies", "completed_studies",
            "patients_with_followup_30d", "patients_needing_followup")] + [
        F.sum(money(c)).alias(c) for c in ("total_billed_amount", "total_collected_amount")]
    # rollup yields (month, province), (month, all provinces) and a grand total;
    # the grand total is the only row with a null month and is not wanted.
    rolled = (base.rollup("month_date", "province").agg(*sums, F.grouping("province").alias("_gp"))
              .where(F.col("month_date").isNotNull()))
    return rolled.select(
        F.when(F.col("_gp") == 0, F.col("province")).alias("province"), "month_date",
        (F.col("_gp") == 1).alias("is_total"), "clinics", "total_appointments",
        "completed_appointments", "total_studies", "completed_studies",
        "patients_with_followup_30d", "patients_needing_followup",
        F.col("total_billed_amount").cast("double").alias("total_billed_amount"),
        F.col("total_collected_amount").cast("double").alias("total_collected_amount"),
        half_up_ratio("completed_appointments", "total_appointments")
        .alias("appointment_completion_rate"),
        half_up_ratio("completed_studies", "total_studies").alias("study_completion_rate"),
        half_up_ratio("patients_with_followup_30d", "patients_needing_followup")
        .alias("followup_compliance_rate"))


def monthly_kpi_trend(mart: DataFrame) -> DataFrame:
    """Month-over-month change of the completion and follow-up rates per clinic.

    The previous row is the clinic's latest earlier month in the mart (not
    necessarily the calendar month before); two rows of one clinic and month
    share the same previous row.
    """
    base = mart.where(F.col("month_date").isNotNull()).select(
        "clinic_sk", "clinic_id", "month_date", "appointment_completion_rate",
        "followup_compliance_rate")
    # Previous distinct month per clinic: the mart holds one row per clinic and
    # month, so the window works on a small table partitioned by clinic.
    months = base.groupBy("clinic_sk", "month_date").agg(
        F.max_by(F.struct("appointment_completion_rate", "followup_compliance_rate"),
                 F.struct("appointment_completion_rate", "followup_compliance_rate")).alias("r"))
    w = Window.partitionBy("clinic_sk").orderBy("month_date")
    prev = months.select(
        "clinic_sk", "month_date",
        F.lag("month_date").over(w).alias("prev_month_date"),
        F.lag(F.col("r")).over(w).alias("_prev"))
    out = base.join(prev, ["clinic_sk", "month_date"], "left")
    # A clinic/month appearing twice in the mart: both rows take the same
    # previous month; its rates come from that month's (single) mart row.
    return out.select(
        "clinic_sk", "clinic_id", "month_date", "appointment_completion_rate",
        "prev_month_date",
        F.col("_prev.appointment_completion_rate").alias("prev_completion_rate"),
        round_half_up(F.col("appointment_completion_rate")
                      - F.col("_prev.appointment_completion_rate")).alias("completion_change"),
        "followup_compliance_rate",
        F.col("_prev.followup_compliance_rate").alias("prev_followup_rate"),
        round_half_up(F.col("followup_compliance_rate")
                      - F.col("_prev.followup_compliance_rate")).alias("followup_change"))


def top_clinics_by_collected(billing_totals: DataFrame, dim_clinics_df: DataFrame,
                             k: int = 3) -> DataFrame:
    """The k clinics with the highest collected billing in each service month."""
    base = billing_totals.where(F.col("billing_month").isNotNull())
    w = Window.partitionBy("billing_month").orderBy(F.col("total_collected_amount").desc(),
                                                    F.col("clinic_sk").asc())
    ranked = base.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    names = dim_clinics_df.groupBy("clinic_sk").agg(F.min("clinic_id").alias("clinic_id"))
    names = bounded_broadcast(names, LOOKUP_ROWS)
    return (ranked.join(names, "clinic_sk", "left")
            .select("billing_month", "rank", "clinic_sk", "clinic_id", "total_collected_amount",
                    "total_billed_amount"))


def collected_share(collected, billed) -> F.Column:
    """collected / billed, half-up to 4 decimals, computed on exact cents."""
    return half_up_ratio(to_cents(collected), to_cents(billed))


def restated_clinic_months(reported: DataFrame, now: DataFrame, reported_at) -> DataFrame:
    """Counts of the mart ``reported`` that differ in the mart ``now``, for months ended by ``reported_at``."""
    counts = ["total_appointments", "completed_appointments", "cancelled_appointments", "no_show_appointments",
              "total_studies", "completed_studies", "patients_with_followup_30d", "patients_needing_followup"]
    ended = F.add_months("month_date", 1).cast("timestamp_ntz") <= ts_lit(reported_at)

    def lines(mart, name, other):
        return (mart.where(ended).unpivot(["clinic_id", "month_date"], counts, "metric", name)
                .withColumn(other, F.lit(0).cast("long")))

    both = lines(reported, "old_value", "new_value").unionByName(lines(now, "new_value", "old_value"))
    # a clinic listed twice repeats its rows, so the largest value stands for them
    return (both.groupBy("clinic_id", "month_date", "metric")
            .agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
            .where("old_value != new_value")
            .withColumn("change", F.col("new_value") - F.col("old_value")))
