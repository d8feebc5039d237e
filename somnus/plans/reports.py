"""Operational reports over the staged tables and the star schema.

Per-patient sequences are reduced to one row per patient and date (or month)
before any window, so a placeholder patient holding a large share of the
visits costs one row per day, not one row per visit, in the ordered step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from somnus.functions.clinical import SEVERE, SEVERITY_BANDS, UNKNOWN
from somnus.functions.dates import date_lit, days_between, month_start, quarter_start
from somnus.functions.rates import half_up_ratio, money, to_cents
from somnus.operators.lookup import bounded_broadcast
from somnus.plans.metrics import COLLECTED_STATUSES, LOOKUP_ROWS

DEFAULT_AS_OF = "2024-10-01"
FOLLOW_UP_DAYS = 30
EPISODE_GAP_DAYS = 30
RETENTION_MONTHS = 6


def care_gaps(led: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed visits whose 30-day follow-up window closed with no next visit in it.

    ``led`` is the staged appointments with ``next_appointment_date``.
    """
    window_end = F.date_add(F.col("appointment_date"), FOLLOW_UP_DAYS)
    no_follow_up = (F.col("next_appointment_date").isNull()
                    | (F.col("next_appointment_date") > window_end))
    return (led.where(F.col("patient_id").isNotNull() & F.col("appointment_date").isNotNull()
                      & (F.col("status") == "completed") & (window_end < date_lit(as_of))
                      & no_follow_up)
            .select("appointment_id", "patient_id", "clinic_id", "appointment_date",
                    "next_appointment_date",
                    F.datediff(date_lit(as_of), window_end).cast("long").alias("days_overdue")))


def _one_row_per_appointment(stg: DataFrame) -> DataFrame:
    """Distinct appointment ids with a patient and date: the earliest-dated row."""
    base = stg.where(F.col("patient_id").isNotNull() & F.col("appointment_date").isNotNull())
    first = F.min(F.struct("appointment_date", "patient_id", "status"))
    return (base.groupBy("appointment_id").agg(first.alias("r"))
            .select("appointment_id", "r.appointment_date", "r.patient_id", "r.status"))


def care_episodes(stg: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's visits grouped into episodes split by gaps of more than ``gap_days``."""
    visits = _one_row_per_appointment(stg)
    per_day = (visits.groupBy("patient_id", "appointment_date")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("status") == "completed").alias("done")))
    w = Window.partitionBy("patient_id").orderBy("appointment_date")
    gap = F.datediff(F.col("appointment_date"), F.lag("appointment_date").over(w))
    starts = per_day.withColumn("_new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    numbered = starts.withColumn(
        "episode_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    return (numbered.groupBy("patient_id", "episode_no")
            .agg(F.min("appointment_date").alias("start_date"),
                 F.max("appointment_date").alias("end_date"),
                 F.sum("n").cast("long").alias("appointments"),
                 F.sum("done").cast("long").alias("completed"))
            .withColumn("span_days", days_between("start_date", "end_date"))
            .select("patient_id", "episode_no", "start_date", "end_date", "appointments",
                    "completed", "span_days"))


def _completed_visits(stg: DataFrame) -> DataFrame:
    return stg.where((F.col("status") == "completed") & F.col("patient_id").isNotNull()
                     & F.col("appointment_date").isNotNull())


def cohort_retention(stg: DataFrame, months: int = RETENTION_MONTHS) -> DataFrame:
    """Share of each first-visit cohort with a completed visit 0..months later."""
    active = (_completed_visits(stg)
              .select("patient_id", month_start("appointment_date").alias("month")).distinct())
    cohorts = active.groupBy("patient_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("long")
    counts = (active.join(cohorts, "patient_id")
              .withColumn("months_after", offset)
              .where(F.col("months_after").between(0, months))
              .groupBy("cohort_month", "months_after")
              .agg(F.count(F.lit(1)).alias("active_patients")))
    grid = (sizes.withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(months))))
            .withColumn("months_after", F.col("months_after").cast("long")))
    return (grid.join(counts, ["cohort_month", "months_after"], "left")
            .select("cohort_month", "months_after", F.col("cohort_size").cast("long"),
                    F.coalesce("active_patients", F.lit(0)).cast("long").alias("active_patients"),
                    half_up_ratio(F.coalesce("active_patients", F.lit(0)), "cohort_size")
                    .alias("retention")))


def _first_completed_study(studies: DataFrame) -> DataFrame:
    return (studies.where((F.col("status") == "completed") & F.col("patient_id").isNotNull()
                          & F.col("study_date").isNotNull())
            .groupBy("patient_id").agg(F.min("study_date").alias("first_study_date")))


def _therapy_days(stg_appointments: DataFrame) -> DataFrame:
    return (stg_appointments.where((F.col("appointment_type") == "cpap_followup")
                                   & (F.col("status") == "completed")
                                   & F.col("patient_id").isNotNull()
                                   & F.col("appointment_date").isNotNull())
            .select("patient_id", "appointment_date").distinct())


def study_to_therapy_days(stg_sleep_studies: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Days from each patient's first completed study to the first CPAP follow-up after it."""
    first = _first_completed_study(stg_sleep_studies)
    therapy = (first.join(_therapy_days(stg_appointments), "patient_id")
               .where(F.col("appointment_date") >= F.col("first_study_date"))
               .groupBy("patient_id").agg(F.min("appointment_date").alias("first_therapy_date")))
    return (first.join(therapy, "patient_id", "left")
            .select("patient_id", "first_study_date", "first_therapy_date",
                    days_between("first_study_date", "first_therapy_date")
                    .alias("days_to_therapy")))


def distinct_patients_monthly(stg: DataFrame) -> DataFrame:
    return (_completed_visits(stg).withColumn("month_date", month_start("appointment_date"))
            .groupBy("clinic_id", "month_date")
            .agg(F.count_distinct("patient_id").alias("patients_seen"),
                 F.count(F.lit(1)).alias("visits")))


def approx_distinct_patients_monthly(stg: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """HyperLogLog sketch estimate of distinct patients per clinic and month.

    Spark's DataSketches HLL aggregate keeps at most 2^lg_config_k registers
    per group (a few kilobytes), counts small groups by exact hash coupons, is
    merged map-side, and repeated rows or patients never raise it.  The
    sketches can be stored and merged later (``hll_union_agg``) to roll months
    into longer periods without rescanning visits.
    """
    sketch = F.hll_sketch_agg("patient_id", lg_config_k)
    return (_completed_visits(stg).withColumn("month_date", month_start("appointment_date"))
            .groupBy("clinic_id", "month_date")
            .agg(sketch.alias("_sketch"))
            .select("clinic_id", "month_date",
                    F.greatest(F.hll_sketch_estimate("_sketch"), F.lit(1)).cast("long")
                    .alias("patients_estimate")))


def ahi_quantiles_by_clinic(stg_sleep_studies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile AHI per clinic and quarter (rank error <= n/accuracy)."""
    base = stg_sleep_studies.where((F.col("status") == "completed") & F.col("ahi_score").isNotNull()
                                   & ~F.isnan("ahi_score") & F.col("study_date").isNotNull())
    q = F.percentile_approx("ahi_score", [0.5, 0.9], accuracy)
    return (base.withColumn("quarter_start", quarter_start("study_date"))
            .groupBy("clinic_id", "quarter_start")
            .agg(F.count(F.lit(1)).alias("studies"), q.alias("q"))
            .select("clinic_id", "quarter_start", "studies", F.col("q")[0].alias("ahi_p50"),
                    F.col("q")[1].alias("ahi_p90")))


def report_turnaround_by_clinic(fct_sleep_studies: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Report turnaround per clinic and month: exact median, 90th percentile, max, late share.

    Exact percentiles keep a value-to-count map per group; turnaround days take
    few distinct values, so the map stays small whatever the row count.
    """
    base = fct_sleep_studies.where(F.col("is_completed") & F.col("days_to_report").isNotNull()
                                   & F.col("clinic_sk").isNotNull())
    return (base.groupBy("clinic_sk", "study_month")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.median("days_to_report").cast("double").alias("median_days"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days_to_report)")
                 .cast("long").alias("p90_days"),
                 F.max("days_to_report").cast("long").alias("max_days"),
                 F.count_if(F.col("days_to_report") > late_after_days).alias("_late"))
            .select("clinic_sk", "study_month", "reports", "median_days", "p90_days", "max_days",
                    half_up_ratio("_late", "reports").alias("late_share")))


def severity_mix_by_clinic(fct_sleep_studies: DataFrame, dim_clinics: DataFrame) -> DataFrame:
    clinics = bounded_broadcast(dim_clinics.select("clinic_sk", "clinic_id"), LOOKUP_ROWS)
    bands = [b for b, _ in SEVERITY_BANDS] + [SEVERE, UNKNOWN]
    counts = [F.count_if(F.col("severity_category") == b).alias(b) for b in bands]
    out = (fct_sleep_studies.join(clinics, "clinic_sk", "inner")
           .groupBy("clinic_id", "study_month").agg(*counts))
    studies = sum((F.col(b) for b in bands), F.lit(0))
    return out.select("clinic_id", "study_month", *bands, studies.cast("long").alias("studies"),
                      half_up_ratio(SEVERE, studies - F.col(UNKNOWN)).alias("severe_share"))


LEAD_BUCKETS = ((None, -1, "negative"), (0, 7, "0-7"), (8, 14, "8-14"), (15, 30, "15-30"),
                (31, 60, "31-60"), (61, None, "61+"))


def lead_bucket(days) -> F.Column:
    expr = None
    for low, high, label in LEAD_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def no_show_rate_by_lead_time(stg: DataFrame) -> DataFrame:
    base = stg.where(F.col("status").isin("completed", "no_show")
                     & F.col("appointment_date").isNotNull() & F.col("created_at").isNotNull())
    lead = F.datediff(F.col("appointment_date"), F.to_date(F.col("created_at")))
    return (base.withColumn("lead_bucket", lead_bucket(lead))
            .groupBy("appointment_type", "lead_bucket")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.count_if(F.col("status") == "no_show").alias("no_shows"))
            .withColumn("no_show_rate", half_up_ratio("no_shows", "appointments")))


def clinician_monthly_workload(stg: DataFrame) -> DataFrame:
    done = F.col("status") == "completed"
    base = (stg.where(F.col("clinician_id").isNotNull() & F.col("appointment_date").isNotNull())
            .withColumn("month_date", month_start("appointment_date")))
    return (base.groupBy("clinician_id", "month_date")
            .agg(F.count(F.lit(1)).alias("appointments"), F.count_if(done).alias("completed"),
                 F.count_if(F.col("status") == "no_show").alias("no_shows"),
                 F.coalesce(F.sum(F.when(done, F.col("duration_minutes"))), F.lit(0))
                 .cast("long").alias("completed_minutes"),
                 F.count_distinct(F.when(done, F.col("patient_id"))).alias("distinct_patients")))


def _billing_measures(keys, stg_billing: DataFrame, extra=()) -> DataFrame:
    status = F.col("billing_status")
    amount = money("amount")
    zero = F.lit(0).cast("decimal(18,2)")
    aggs = [F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("billed"),
            F.sum(F.when(status.isin(*COLLECTED_STATUSES), amount).otherwise(zero))
            .alias("collected")]
    for name, statuses in extra:
        aggs.append(F.sum(F.when(status.isin(*statuses), amount).otherwise(zero)).alias(name))
    return stg_billing.groupBy(*keys).agg(*aggs)


def clinician_revenue(stg_billing: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Billing per clinician who saw the patient, through the billed appointment."""
    seen_by = (stg_appointments.groupBy("appointment_id")
               .agg(F.min("clinician_id").alias("clinician_id")))
    billed = (stg_billing.join(seen_by, "appointment_id", "left")
              .withColumn("month_date", month_start("service_date")))
    out = _billing_measures(["clinician_id", "month_date"], billed)
    return out.select("clinician_id", "month_date", "lines",
                      F.col("billed").cast("double").alias("billed"),
                      F.col("collected").cast("double").alias("collected"))


def insurer_collection_rates(stg_billing: DataFrame) -> DataFrame:
    base = stg_billing.withColumn("month_date", month_start("service_date"))
    out = _billing_measures(["insurance_provider", "month_date"], base,
                            extra=(("denied", ("denied",)), ("pending", ("pending",))))
    return out.select("insurance_provider", "month_date", "lines",
                      *[F.col(c).cast("double").alias(c)
                        for c in ("billed", "collected", "denied", "pending")],
                      half_up_ratio(to_cents("collected"), to_cents("billed"))
                      .alias("collection_rate"))


def billing_month_mismatch(stg_billing: DataFrame) -> DataFrame:
    expected = F.date_format("service_date", "yyyy-MM")
    return (stg_billing.withColumn("expected_month", expected)
            .where(~F.col("billing_month").eqNullSafe(F.col("expected_month")))
            .select("billing_id", "service_date", "billing_month", "expected_month"))


def billing_reconciliation(stg_billing: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Completed visits never billed, bills of unknown visits, bills of visits not completed."""
    visits = (stg_appointments.groupBy("appointment_id")
              .agg(F.max(F.coalesce(F.col("status") == "completed", F.lit(False)))
                   .alias("completed")))
    bills = stg_billing.select("billing_id", "appointment_id")
    matched = bills.join(visits, "appointment_id", "left")
    issues = matched.select(
        F.when(F.col("completed").isNull(), "unknown_appointment")
        .when(~F.col("completed"), "not_completed").alias("issue"),
        "appointment_id", "billing_id").where(F.col("issue").isNotNull())
    unbilled = (visits.where("completed").select("appointment_id")
                .join(bills.where(F.col("appointment_id").isNotNull()), "appointment_id", "left_anti")
                .select(F.lit("unbilled").alias("issue"), "appointment_id",
                        F.lit(None).cast("string").alias("billing_id")))
    return issues.unionByName(unbilled)


def stale_scheduled_appointments(stg: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past appointments whose only status is still 'scheduled'."""
    stale_row = (F.col("status") == "scheduled") & (F.col("appointment_date") < date_lit(as_of))
    other = F.col("status").isNotNull() & (F.col("status") != "scheduled")
    per_id = (stg.groupBy("appointment_id")
              .agg(F.min(F.when(stale_row, F.struct("appointment_date", "patient_id", "clinic_id")))
                   .alias("r"),
                   F.count_if(other).alias("_others")))
    return (per_id.where(F.col("r").isNotNull() & (F.col("_others") == 0))
            .select("appointment_id", "r.patient_id", "r.clinic_id", "r.appointment_date",
                    F.datediff(date_lit(as_of), F.col("r.appointment_date")).cast("long")
                    .alias("days_past")))


def care_pathway_funnel(stg_appointments: DataFrame, stg_sleep_studies: DataFrame) -> DataFrame:
    """First consultation -> completed study on or after it -> CPAP follow-up after that study."""
    consults = _completed_visits(stg_appointments).where(
        F.col("appointment_type") == "initial_consult")
    # two map-side combined aggregations instead of a join on the patient key:
    # smallest clinic per consultation day, then the patient's first day
    per_day = (consults.groupBy("patient_id", "appointment_date")
               .agg(F.min("clinic_id").alias("clinic_id")))
    entry = (per_day.groupBy("patient_id")
             .agg(F.min(F.struct("appointment_date", "clinic_id")).alias("e"))
             .select("patient_id", F.col("e.appointment_date").alias("entry_date"),
                     F.col("e.clinic_id").alias("entry_clinic_id")))
    studies = (stg_sleep_studies.where((F.col("status") == "completed")
                                       & F.col("patient_id").isNotNull()
                                       & F.col("study_date").isNotNull())
               .select("patient_id", "study_date").distinct())
    studied = (entry.join(studies, "patient_id")
               .where(F.col("study_date") >= F.col("entry_date"))
               .groupBy("patient_id").agg(F.min("study_date").alias("first_study")))
    treated = (studied.join(_therapy_days(stg_appointments), "patient_id")
               .where(F.col("appointment_date") >= F.col("first_study"))
               .select("patient_id").distinct().withColumn("_treated", F.lit(1)))
    per_patient = (entry.join(studied, "patient_id", "left").join(treated, "patient_id", "left")
                   .withColumn("entry_month", month_start("entry_date")))
    out = (per_patient.groupBy("entry_clinic_id", "entry_month")
           .agg(F.count(F.lit(1)).alias("consulted"),
                F.count("first_study").alias("studied"),
                F.count("_treated").alias("treated")))
    return out.select("entry_clinic_id", "entry_month", "consulted", "studied", "treated",
                      half_up_ratio("studied", "consulted").alias("study_rate"),
                      half_up_ratio("treated", "studied").alias("treatment_rate"))


def billing_lag_by_clinic(stg_billing: DataFrame, late_after_days: int = 14) -> DataFrame:
    """How long after the service each clinic bills, per service month.

    lag_days = calendar days from service_date to the date the billing line was
    created.  Exact median and 90th percentile (the smallest lag with at least
    90% of lines at or below it); lag days take few distinct values, so the
    exact percentile state per group stays small.
    """
    lag = F.datediff(F.to_date("created_at"), F.col("service_date"))
    base = (stg_billing.where(F.col("service_date").isNotNull() & F.col("created_at").isNotNull())
            .withColumn("lag_days", lag).withColumn("month_date", month_start("service_date")))
    return (base.groupBy("clinic_id", "month_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.median("lag_days").cast("double").alias("median_lag_days"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag_days)").cast("long")
                 .alias("p90_lag_days"),
                 F.count_if(F.col("lag_days") > late_after_days).alias("_late"))
            .select("clinic_id", "month_date", "lines", "median_lag_days", "p90_lag_days",
                    half_up_ratio("_late", "lines").alias("late_share")))


def clinician_follow_up_compliance(fct_appointments: DataFrame, dim_clinicians: DataFrame) -> DataFrame:
    """Per clinician and month: completed visits and the share followed up within 30 days."""
    names = bounded_broadcast(
        dim_clinicians.groupBy("clinician_sk").agg(F.min("clinician_id").alias("clinician_id")),
        LOOKUP_ROWS)
    done = fct_appointments.where(F.col("is_completed") & F.col("clinician_sk").isNotNull())
    counts = (done.groupBy("clinician_sk", "appointment_month")
              .agg(F.count(F.lit(1)).alias("completed_visits"),
                   F.count_if(F.col("has_follow_up_within_30d")).alias("followed_up")))
    return (counts.join(names, "clinician_sk", "left")
            .select("clinician_sk", "clinician_id", F.col("appointment_month").alias("month_date"),
                    "completed_visits", "followed_up",
                    half_up_ratio("followed_up", "completed_visits").alias("compliance_rate")))


def pending_study_reports(fct_sleep_studies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed studies on or before the as-of date that still have no report."""
    waiting = (F.col("is_completed") & F.col("report_generated_at").isNull()
               & F.col("study_date").isNotNull() & (F.col("study_date") <= date_lit(as_of)))
    return (fct_sleep_studies.where(waiting)
            .select("study_id", "clinic_sk", "clinician_sk", "study_date",
                    F.datediff(date_lit(as_of), F.col("study_date")).cast("long")
                    .alias("days_waiting")))


def patient_timeline(stg_appointments: DataFrame, stg_sleep_studies: DataFrame, stg_clinician_notes: DataFrame,
                     stg_billing: DataFrame) -> DataFrame:
    """Every patient's visits, studies, notes and bills as one numbered sequence.

    Events are numbered within a day, and days are counted up per patient, so a
    patient with very many events is spread over tasks by day.
    """
    sources = [("appointment", stg_appointments, "appointment_id", "appointment_date", "status"),
               ("sleep_study", stg_sleep_studies, "study_id", "study_date", "status"),
               ("note", stg_clinician_notes, "note_id", "note_date", "note_type"),
               ("billing", stg_billing, "billing_id", "service_date", "billing_status")]
    parts = [df.select("patient_id", F.col(date).cast("date").alias("event_date"), F.lit(i).alias("place"),
                       F.lit(kind).alias("event_type"), F.col(key).alias("record_id"), F.col(detail).alias("detail"))
             for i, (kind, df, key, date, detail) in enumerate(sources)]
    events = reduce(DataFrame.unionByName, parts).where("patient_id is not null and event_date is not null").distinct()
    within = Window.partitionBy("patient_id", "event_date").orderBy("place", "record_id", F.col("detail").asc_nulls_last())
    days = Window.partitionBy("patient_id").orderBy("event_date")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    per_day = (events.groupBy("patient_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
               .select("patient_id", "event_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                       F.lag("event_date").over(days).alias("previous")))
    numbered = events.withColumn("number", F.row_number().over(within)).join(per_day, ["patient_id", "event_date"])
    since = F.when(F.col("number") == 1, days_between("previous", "event_date")).otherwise(0)
    return numbered.select("patient_id", (F.col("before") + F.col("number")).alias("event_no"), "event_date",
                           "event_type", "record_id", "detail", since.alias("days_since_previous"))


def visits_outside_home_clinic(stg_appointments: DataFrame, history: DataFrame, dim_clinics: DataFrame) -> DataFrame:
    """Completed visits of each home clinic's patients, and how many were at other clinics.

    ``history`` has the versions of every patient; the one in force at the start
    of the visit's day names the home clinic, and the first also counts for the
    time before it.  Visits are counted per patient, day and clinic before the
    versions are looked up, so a placeholder patient costs a row for each of these.
    """
    clinics = bounded_broadcast(dim_clinics.select("clinic_id").distinct(), LOOKUP_ROWS)
    visits = (stg_appointments.where((F.col("status") == "completed") & F.col("appointment_date").isNotNull())
              .join(clinics, "clinic_id", "left_semi")
              .groupBy("appointment_id").agg(F.min(F.struct("appointment_date", "clinic_id", "patient_id")).alias("v"))
              .groupBy("v.patient_id", "v.appointment_date", "v.clinic_id").agg(F.count(F.lit(1)).alias("n")))
    versions = history.select(F.col("patient_id").alias("owner"), F.col("clinic_id").alias("home_clinic_id"),
                              "version_no", "valid_from", "valid_to")
    day = F.col("appointment_date").cast("timestamp_ntz")
    in_force = (((F.col("version_no") == 1) | (F.col("valid_from") <= day))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    placed = (visits.join(versions, (F.col("patient_id") == F.col("owner")) & in_force)
              .where("home_clinic_id is not null")
              .groupBy("home_clinic_id", month_start("appointment_date").alias("month_date"), "clinic_id")
              .agg(F.sum("n").alias("n")))
    away = F.col("clinic_id") != F.col("home_clinic_id")
    return (placed.groupBy("home_clinic_id", "month_date")
            .agg(F.sum("n").alias("visits"), F.sum(F.when(away, F.col("n")).otherwise(0)).alias("visits_elsewhere"),
                 F.min(F.when(away, F.struct((-F.col("n")).alias("n"), "clinic_id"))).alias("top"))
            .select("home_clinic_id", "month_date", "visits", "visits_elsewhere",
                    half_up_ratio("visits_elsewhere", "visits").alias("elsewhere_share"),
                    F.col("top.clinic_id").alias("top_other_clinic_id")))
