"""Expected demand and slots for overdue follow-ups."""

import datetime as dt

from pyspark.sql import functions as F

from somnus import jobs
from somnus.plans import scheduling

DAY = lambda month, day, hour=0: dt.datetime(2024, month, day, hour)


def test_forecast_beats_the_mean_week(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = {(r[0], r[1]): r[2] for r in jobs.appointment_demand_forecast(spark, folder).collect()}
    first = dt.date(2024, 7, 1)
    demand = {(r[0], r[1]): r[2] for r in jobs.stg_appointments(spark, folder).where("clinic_id is not null")
              .groupBy("clinic_id", F.trunc("appointment_date", "week")).agg(F.count_distinct("appointment_id")).collect()}
    recent = [first - dt.timedelta(7 * k) for k in range(1, 9)]
    mean = {c: sum(demand.get((c, w), 0) for w in recent) / 8 for c in {c for c, w in demand if w in recent}}
    assert set(found) == {(c, first + dt.timedelta(7 * k)) for c in mean for k in range(13)}
    assert min(found.values()) >= 0
    error = sum(abs(p - demand.get(key, 0)) for key, p in found.items())
    plain = sum(abs(mean[key[0]] - demand.get(key, 0)) for key in found)
    assert error < plain


def test_forecast_reads_nothing_booked_later(spark):
    made = "appointment_id string, clinic_id string, appointment_date date, created_at timestamp_ntz"
    past = [(f"p{w}{i}", "a", (DAY(7, 1) - dt.timedelta(7 * w)).date(), DAY(7, 1) - dt.timedelta(7 * w + lead))
            for w in range(1, 9) for i, lead in enumerate([1, 20])]
    ahead = [("x", "a", DAY(7, 3).date(), DAY(6, 1)), ("x", "a", DAY(7, 3).date(), DAY(6, 2)),  # one appointment, sent twice
             ("later", "a", DAY(7, 3).date(), DAY(7, 1)), ("new", "b", DAY(7, 3).date(), DAY(6, 1)),
             ("none", None, DAY(6, 20).date(), DAY(6, 1))]
    rows = scheduling.appointment_demand_forecast(spark.createDataFrame(past + ahead, made)).orderBy("week_start").collect()
    # half of all appointments are booked the day before their week, half 20 days before it
    assert [r["predicted_appointments"] for r in rows] == [1, 1, 1] + [2] * 10


def test_overdue_patients_take_free_slots_in_order(spark):
    gaps = spark.createDataFrame(
        [("p1", "a", 5, None), ("p2", "a", 9, None), ("p3", "a", 5, None), ("p4", "a", 1, None), ("p5", "b", 3, None),
         ("seen", "a", 50, DAY(9, 1).date()), ("booked", "a", 60, None), ("lost", None, 70, None)],
        "patient_id string, clinic_id string, days_overdue long, next_appointment_date date")
    current = spark.createDataFrame(
        [("booked", "a", "c1", DAY(10, 2).date(), "scheduled", 40), ("p1", "a", "c1", DAY(10, 2).date(), "cancelled", 60)],
        "patient_id string, clinic_id string, clinician_id string, appointment_date date, status string, duration_minutes long")
    shift = lambda i, who, start, end, clinic="a", status="planned": (i, who, clinic, start, end, status, DAY(9, 1), DAY(9, 1))
    shifts = spark.createDataFrame(
        [shift("s1", "c1", DAY(10, 2, 9), DAY(10, 2, 10)), shift("s2", "c1", DAY(10, 2, 9), DAY(10, 2, 11)),  # 80 minutes free
         shift("s3", "c2", DAY(10, 2, 9), DAY(10, 2, 10), status=" Cancelled"), shift("s4", "c2", DAY(10, 1, 23), DAY(10, 2, 0)),
         shift("s5", "c2", DAY(10, 15, 9), DAY(10, 15, 12)), shift("s6", "c2", DAY(9, 30, 9), DAY(9, 30, 12))],
        "shift_id string, clinician_id string, clinic_id string, starts_at timestamp_ntz, ends_at timestamp_ntz, "
        "status string, updated_at timestamp_ntz, received_at timestamp_ntz")
    rows = scheduling.plan_overdue_followups(gaps, current, shifts).orderBy("slot_date", "slot_no").collect()
    assert [(r[0], r[3].day, r[4], r[5]) for r in rows] == [("p2", 1, "c2", 1), ("p1", 1, "c2", 2), ("p3", 2, "c1", 1), ("p4", 2, "c1", 2)]
