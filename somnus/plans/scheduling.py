"""Planning: capacity, reminders, overbooking, expected demand and slots for overdue follow-ups.

Most read the current appointments, with the outcomes and dates of the booking
system's change feed applied (``somnus.streaming.changes``), and the clinicians'
shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from somnus.functions.dates import date_lit, days_between
from somnus.functions.rates import half_up_ratio
from somnus.functions.text import lower_trim
from somnus.sources.landing import read_table

DEFAULT_AS_OF = "2024-10-01"
DEFAULT_FORECAST_FROM = "2024-07-01"
FORECAST_WEEKS = 13
RECENT_WEEKS = 8
SLOT_MINUTES = 30
OUTCOMES = ("completed", "no_show", "cancelled")
SHIFT_COLUMNS = ("starts_at", "ends_at", "clinic_id", "clinician_id", "status")


def read_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Delivered versions of clinicians' shifts."""
    times = ("starts_at", "ends_at", "updated_at", "received_at")
    shifts = read_table(spark, root, "clinician_schedules")
    return shifts.withColumns({c: F.col(c).cast("timestamp_ntz") for c in times})


def _current_shifts(schedules: DataFrame) -> DataFrame:
    """The current version of every shift that takes place."""
    latest = schedules.groupBy("shift_id").agg(
        F.max(F.struct("updated_at", "received_at", *SHIFT_COLUMNS)).alias("v")).select("v.*")
    return latest.where((F.coalesce(lower_trim("status"), F.lit("")) != "cancelled") & F.col("clinician_id").isNotNull()
                        & F.col("clinic_id").isNotNull() & (F.col("ends_at") > F.col("starts_at")))


def _covered_time(shifts: DataFrame, *period: str) -> DataFrame:
    """Shifts with ``begins``, where each adds to what all that started before it cover, per clinician, clinic and period."""
    earlier = (Window.partitionBy("clinic_id", "clinician_id", *period).orderBy("starts_at", "ends_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    return shifts.withColumn("begins", F.greatest("starts_at", F.max("ends_at").over(earlier))).where("ends_at > begins")


def _shift_weeks(schedules: DataFrame) -> DataFrame:
    """The current shifts, cut at the ends of weeks."""
    valid = _current_shifts(schedules)
    last_moment = F.col("ends_at") - F.expr("INTERVAL '0.000001' SECOND")
    weeks = F.sequence(F.trunc(F.col("starts_at").cast("date"), "week"), F.trunc(last_moment.cast("date"), "week"),
                       F.expr("INTERVAL 7 DAYS"))
    begins = F.col("week_start").cast("timestamp_ntz")
    return (valid.withColumn("week_start", F.explode(weeks))
            .select("clinic_id", "clinician_id", "week_start", F.greatest("starts_at", begins).alias("starts_at"),
                    F.least(F.col("ends_at"), begins + F.expr("INTERVAL 7 DAYS")).alias("ends_at")))


def clinic_capacity_utilization(stg_appointments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Booked minutes against the minutes clinicians are there, per clinic and week.

    Overlapping shifts of a clinician at a clinic count once: each adds only
    what reaches beyond all that started before it.
    """
    available = (_covered_time(_shift_weeks(schedules), "week_start").groupBy("clinic_id", "week_start")
                 .agg(F.sum(F.col("ends_at") - F.col("begins")).alias("time"))
                 .select("clinic_id", "week_start", F.lit(0).cast("long").alias("booked"),
                         F.expr("CAST(CAST(time AS INTERVAL MINUTE) AS BIGINT)").alias("available")))
    taken = F.coalesce(F.col("status") != "cancelled", F.lit(True))
    booked = (stg_appointments.where(F.col("clinic_id").isNotNull() & F.col("appointment_date").isNotNull() & taken)
              .distinct().select("clinic_id", F.trunc("appointment_date", "week").alias("week_start"),
                                 F.col("duration_minutes").alias("booked"), F.lit(0).cast("long").alias("available")))
    return (booked.unionByName(available).groupBy("clinic_id", "week_start")
            .agg(F.sum("booked").alias("booked_minutes"), F.sum("available").alias("available_minutes"))
            .withColumn("utilization", half_up_ratio("booked_minutes", "available_minutes")))


def reminder_timing_effect(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Confirmations, cancellations and no-shows by days from the last reminder to the visit."""
    visits = (current.where(F.col("status").isin(*OUTCOMES) & F.col("appointment_date").isNotNull())
              .select("appointment_id", "appointment_type", "appointment_date", "status", "status_changed_at"))
    sent = changes.where("changed_at is not null").select(
        "appointment_id", "changed_at", lower_trim("change_type").alias("kind"))
    in_time = ((F.col("kind") == "reminder_sent") & (F.col("changed_at").cast("date") <= F.col("appointment_date"))
               & ((F.col("status") != "cancelled") | F.col("status_changed_at").isNull()
                  | (F.col("changed_at") <= F.col("status_changed_at"))))
    # whether a confirmation follows the reminder is settled by the latest of each
    found = (sent.where(F.col("kind").isin("reminder_sent", "confirmed")).join(visits, "appointment_id")
             .groupBy("appointment_id").agg(F.max(F.when(in_time, F.col("changed_at"))).alias("reminded"),
                                            F.max(F.when(F.col("kind") == "confirmed", F.col("changed_at"))).alias("confirmed")))
    confirmed = F.col("confirmed").isNotNull() & (F.col("reminded").isNull() | (F.col("confirmed") >= F.col("reminded")))
    counted = (visits.join(found, "appointment_id", "left")
               .groupBy("appointment_type", days_between("reminded", "appointment_date").alias("days_before"))
               .agg(F.count(F.lit(1)).alias("appointments"), F.count_if(confirmed).alias("confirmed"),
                    F.count_if(F.col("status") == "cancelled").alias("cancelled"),
                    F.count_if(F.col("status") == "no_show").alias("no_shows")))
    came = F.col("appointments") - F.col("cancelled")
    return counted.withColumn("no_show_rate", half_up_ratio(F.col("no_shows"), came))


def overbooking_backtest(current: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Slots an overbooking rule would have filled, and patients too many, per clinic and day.

    The rule is decided at the start of the day before: it books as many extra
    patients as the clinic's share of dropouts over the 28 days known by then
    predicts.
    """
    decision = F.date_sub("appointment_date", 1).cast("timestamp_ntz")
    known = (F.col("created_at") < decision) & (
        F.col("status").isin("completed", "no_show")
        | ((F.col("status") == "cancelled") & (F.col("status_changed_at") >= decision)))
    days = (current.where(F.col("clinic_id").isNotNull() & (F.col("appointment_date") < date_lit(as_of)) & known)
            .groupBy("clinic_id", "appointment_date")
            .agg(F.count(F.lit(1)).alias("booked"), F.count_if(F.col("status") != "completed").alias("dropouts")))
    recent = Window.partitionBy("clinic_id").orderBy(F.unix_date("appointment_date")).rangeBetween(-29, -2)
    ruled = days.withColumns({"_booked": F.sum("booked").over(recent), "_dropouts": F.sum("dropouts").over(recent)})
    filled = F.least("extra", "dropouts")
    return (ruled.withColumn("extra", F.coalesce(F.expr("booked * _dropouts div _booked"), F.lit(0)).cast("long"))
            .select("clinic_id", "appointment_date", "booked", "dropouts", "extra", filled.alias("slots_filled"),
                    (F.col("dropouts") - filled).alias("slots_empty"), (F.col("extra") - filled).alias("overbooked")))


def appointment_demand_forecast(stg_appointments: DataFrame, forecast_from=DEFAULT_FORECAST_FROM,
                                weeks: int = FORECAST_WEEKS, recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """Expected appointments of every clinic in each of the coming weeks.

    What is booked already counts as it is.  The bookings still to come follow
    the booking curve: the share of the recent weeks' appointments that were
    booked as late as that, times the clinic's mean week.  ``forecast_from`` is a
    Monday; only rows created before it are read.
    """
    first = date_lit(forecast_from)
    week = F.trunc("appointment_date", "week")
    known = (stg_appointments.where(
        F.col("clinic_id").isNotNull() & (F.col("created_at") < first.cast("timestamp_ntz"))
        & (F.col("appointment_date") >= F.date_sub(first, 7 * recent_weeks))
        & (F.col("appointment_date") < F.date_add(first, 7 * weeks)))
        .groupBy("clinic_id", week.alias("week_start"), "appointment_id")
        .agg(F.min("created_at").cast("date").alias("booked_on")))
    # weeks that lay between the booking and the appointment's week; below zero within that week
    lead = F.floor((days_between("booked_on", "week_start") - 1) / 7)
    booked = known.groupBy("clinic_id", "week_start", lead.alias("lead")).count()
    recent = booked.where(F.col("week_start") < first)
    means = recent.groupBy("clinic_id").agg((F.sum("count") / recent_weeks).alias("mean"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")
    curve = (recent.groupBy("lead").agg(F.sum("count").alias("n")).select("lead", "n", ahead).groupBy("ahead")
             .agg((F.sum(F.when(F.col("lead") < F.col("ahead"), F.col("n")).otherwise(0)) / F.sum("n")).alias("to_come")))
    coming = booked.where(F.col("week_start") >= first).groupBy("clinic_id", "week_start").agg(F.sum("count").alias("booked"))
    return (means.select("*", ahead).join(curve, "ahead")
            .withColumn("week_start", F.date_add(first, (F.col("ahead") * 7).cast("int")))
            .join(coming, ["clinic_id", "week_start"], "left")
            .select("clinic_id", "week_start",
                    (F.coalesce("booked", F.lit(0)) + F.col("mean") * F.col("to_come")).alias("predicted_appointments")))


def _free_slots(current: DataFrame, schedules: DataFrame, as_of, days: int) -> DataFrame:
    """Free slots of clinicians in the coming days, numbered by day and within each clinic (``turn``)."""
    soon = lambda day: (day >= date_lit(as_of)) & (day < F.date_add(date_lit(as_of), days))
    shifts = _current_shifts(schedules).withColumn("slot_date", F.col("starts_at").cast("date")).where(soon(F.col("slot_date")))
    key = ["clinic_id", "clinician_id", "slot_date"]
    present = (_covered_time(shifts, "slot_date").groupBy(*key).agg(F.sum(F.col("ends_at") - F.col("begins")).alias("time"))
               .select(*key, F.expr("CAST(CAST(time AS INTERVAL MINUTE) AS BIGINT)").alias("minutes")))
    taken = (current.where(soon(F.col("appointment_date"))).withColumnRenamed("appointment_date", "slot_date")
             .groupBy(*key).agg(F.sum("duration_minutes").alias("taken")))
    slots = F.floor((F.col("minutes") - F.coalesce("taken", F.lit(0))) / SLOT_MINUTES)
    turn = F.row_number().over(Window.partitionBy("clinic_id").orderBy("slot_date", "slot_no", "clinician_id"))
    return (present.join(taken, key, "left").withColumn("slots", slots).where("slots > 0")
            .select(*key, F.explode(F.sequence(F.lit(1).cast("long"), "slots")).alias("slot_no")).withColumn("turn", turn))


def plan_overdue_followups(gaps: DataFrame, current: DataFrame, schedules: DataFrame, as_of=DEFAULT_AS_OF,
                           days: int = 14) -> DataFrame:
    """A free slot at their clinic for patients whose follow-up is overdue, longest overdue first.

    ``gaps`` is the result of ``care_gaps``.  Patients who have an appointment
    ahead need none.  A clinic's patients take its slots in order until either
    runs out.
    """
    standing = current.where(F.coalesce(F.col("status") != "cancelled", F.lit(True)))
    ahead = standing.where(F.col("appointment_date") >= date_lit(as_of)).select("patient_id")
    waiting = (gaps.where("next_appointment_date is null and clinic_id is not null")
               .select("patient_id", "clinic_id", "days_overdue").join(ahead, "patient_id", "left_anti"))
    # places in the queue: those of a day are few, so only counts are summed over a whole clinic
    longer = Window.partitionBy("clinic_id").orderBy(F.desc("days_overdue")).rowsBetween(Window.unboundedPreceding, -1)
    served = (waiting.groupBy("clinic_id", "days_overdue").count()
              .select("clinic_id", "days_overdue", F.coalesce(F.sum("count").over(longer), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("clinic_id", "days_overdue").orderBy("patient_id"))
    queue = (waiting.withColumn("place", place).join(served, ["clinic_id", "days_overdue"])
             .withColumn("turn", F.col("before") + F.col("place")))
    return queue.join(_free_slots(standing, schedules, as_of, days), ["clinic_id", "turn"]).select(
        "patient_id", "clinic_id", "days_overdue", "slot_date", "clinician_id", "slot_no")
