"""How CPAP therapy works out: apnea before and after its start, and how long patients keep attending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from somnus.functions.clinical import SEVERE, SEVERITY_BANDS, severity_category
from somnus.functions.dates import date_lit, days_between

DEFAULT_AS_OF = "2024-10-01"
RETURN_DAYS = 180
THERAPY_VISIT = "cpap_followup"


def _attended(stg_appointments: DataFrame) -> DataFrame:
    return stg_appointments.where("status = 'completed' and patient_id is not null and appointment_date is not null")


def _rank(band: str) -> Column:
    return F.array_position(F.array(*[F.lit(name) for name, _ in SEVERITY_BANDS], F.lit(SEVERE)), F.col(band))


def therapy_outcome(stg_sleep_studies: DataFrame, stg_appointments: DataFrame) -> DataFrame:
    """Severity of each clinic's therapy patients in the last study before therapy and the first one after.

    Therapy starts with the first completed CPAP visit; a study of that day
    counts as before.  Patients without both studies are left out.
    """
    # the earliest day first, on it a known clinic before none, then the smallest
    visit = F.struct("appointment_date", F.col("clinic_id").isNull(), "clinic_id")
    starts = (_attended(stg_appointments).where(F.col("appointment_type") == THERAPY_VISIT)
              .groupBy("patient_id").agg(F.min(visit).alias("v"))
              .select("patient_id", F.col("v.appointment_date").alias("start"), "v.clinic_id"))
    # one study for each patient and day, so that the join sees no patient with countless rows
    studies = (stg_sleep_studies.where("status = 'completed' and patient_id is not null and study_date is not null "
                                       "and ahi_score is not null and not isnan(ahi_score)")
               .groupBy("patient_id", "study_date").agg(F.min(F.struct("study_id", "ahi_score")).alias("s"))
               .select("patient_id", "study_date", "s.ahi_score"))
    score = F.struct("study_date", "ahi_score")
    early = F.col("study_date") <= F.col("start")
    pairs = (studies.join(starts, "patient_id").groupBy("patient_id", "clinic_id")
             .agg(F.max(F.when(early, score)).alias("before"), F.min(F.when(~early, score)).alias("after"))
             .where("before is not null and after is not null")
             .select("clinic_id", F.col("before.ahi_score").alias("before"), F.col("after.ahi_score").alias("after"))
             .withColumns({"severity_before": severity_category("before"), "severity_after": severity_category("after")}))
    change = _rank("severity_after") - _rank("severity_before")
    return pairs.groupBy("clinic_id", "severity_before").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(change < 0).alias("improved"),
        F.count_if(change > 0).alias("worsened"), F.avg("before").alias("mean_ahi_before"),
        F.avg("after").alias("mean_ahi_after"))


def therapy_persistence(stg_appointments: DataFrame, as_of=DEFAULT_AS_OF, return_days: int = RETURN_DAYS) -> DataFrame:
    """Kaplan-Meier estimate of the share of a clinic's therapy patients who still attend after some days.

    A patient drops out at the first visit that no other follows within
    ``return_days``.  Visits too recent to tell end the observation instead.
    """
    cutoff = F.date_sub(date_lit(as_of), return_days)
    therapy = F.col("appointment_type") == THERAPY_VISIT
    days = (_attended(stg_appointments).where(F.col("appointment_date") < date_lit(as_of))
            .groupBy("patient_id", "appointment_date")
            .agg(F.max(F.when(therapy, F.col("appointment_date"))).alias("therapy_date"),
                 F.min(F.when(therapy, F.col("clinic_id"))).alias("clinic_id")))
    following = F.lead("appointment_date").over(Window.partitionBy("patient_id").orderBy("appointment_date"))
    start = F.min("therapy_date").over(Window.partitionBy("patient_id"))
    visits = (days.withColumns({"following": following, "start": start})
              .where((F.col("start") < cutoff) & (F.col("appointment_date") >= F.col("start"))))
    last = (F.col("appointment_date") < cutoff) & (
        F.col("following").isNull() | (F.col("following") > F.date_add("appointment_date", return_days)))
    patients = visits.groupBy("patient_id", "start").agg(
        F.min(F.when(last, F.col("appointment_date"))).alias("left_on"),
        F.max(F.when(F.col("appointment_date") == F.col("start"), F.col("clinic_id"))).alias("clinic_id"))
    # from here on at most one row for each clinic and day
    spans = (patients.groupBy("clinic_id", days_between("start", F.coalesce("left_on", cutoff)).alias("days"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("left_on").alias("dropouts")))
    clinic = Window.partitionBy("clinic_id")
    observed = spans.withColumn("at_risk", F.sum("n").over(clinic.orderBy(F.desc("days"))))
    staying = F.product(1 - F.col("dropouts") / F.col("at_risk")).over(clinic.orderBy("days"))
    return (observed.withColumn("persistence", staying).where("dropouts > 0")
            .select("clinic_id", "days", "at_risk", "dropouts", "persistence"))
