"""The change feed: order, repeats and restarts don't matter; restated months by hand."""

import datetime as dt
import random

from somnus.plans.metrics import restated_clinic_months
from somnus.session import run_folder
from somnus.streaming import changes

STAGED = ("appointment_id string, patient_id string, clinic_id string, clinician_id string, appointment_date date, "
          "appointment_type string, status string, duration_minutes long, created_at timestamp_ntz")


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_deliveries_in_any_order_and_repeated_give_the_same_table(spark):
    # visits and changes are made up for the test
    staged = spark.createDataFrame(
        [(i, "p", "c", "d", dt.date(2024, 2, 1), "consult", "scheduled", 30, at(1)) for i in ("a1", "a2", "a3")]
        + [("a1", "p", "c", "d", dt.date(2024, 2, 9), "consult", "scheduled", 45, None)], STAGED)
    feed = [("x1", "a1", " Rescheduled", at(2), dt.date(2024, 3, 1), at(3)),
            ("x2", "a1", "completed", at(5), None, at(6)),
            ("x3", "a1", "rescheduled", at(4), None, at(7)),        # late, without a date
            ("x4", "a2", "cancelled", at(4), None, at(5)),
            ("x5", "a2", "rescheduled", at(4), dt.date(2024, 4, 1), at(5)),  # same time, larger id
            ("x6", "a3", "reminder_sent", at(4), None, at(5)),
            ("x7", "gone", "cancelled", at(4), None, at(5)),
            ("x8", "a3", "cancelled", None, None, at(5)), ("x9", None, "cancelled", at(4), None, at(5))]
    want = {("a1", dt.date(2024, 3, 1), "completed", 30, at(5)), ("a2", dt.date(2024, 4, 1), "scheduled", 30, at(4)),
            ("a3", dt.date(2024, 2, 1), "scheduled", 30, None)}
    for seed in (1, 2):
        root, state = run_folder(spark, "feed"), run_folder(spark, "feed-state")
        rows = random.Random(seed).sample(feed, len(feed))
        for delivery in (rows[:4], rows[4:] + rows[:2]):  # the stream stops and starts again between the two
            (spark.createDataFrame(delivery, changes.CHANGE_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{root}/appointment_changes.parquet"))
            ledger = changes.follow_changes(spark, root, staged, state)
        got = changes.current_appointments(staged, ledger).select(
            "appointment_id", "appointment_date", "status", "duration_minutes", "status_changed_at").collect()
        assert len(got) == 3 and {tuple(r) for r in got} == want
        unknown = ledger.read("unknown", changes.CHANGE_SCHEMA).select("change_id").distinct().collect()
        assert {r[0] for r in unknown} == {"x7", "x9"}


def test_restated_months_list_changed_counts_of_ended_months(spark):
    counts = ("total_appointments", "completed_appointments", "cancelled_appointments", "no_show_appointments",
              "total_studies", "completed_studies", "patients_with_followup_30d", "patients_needing_followup")
    schema = "clinic_id string, month_date date, " + ", ".join(f"{c} long" for c in counts)

    def mart(*rows):
        return spark.createDataFrame([(c, m, n, *[0] * 7) for c, m, n in rows], schema)

    june, july, august = (dt.date(2024, m, 1) for m in (6, 7, 8))
    old = mart(("c1", june, 5), ("c1", june, 5), ("c1", july, 2), ("c1", august, 1), ("c1", None, 1))
    new = mart(("c1", june, 7), ("c1", june, 7), ("c1", july, 2), ("c1", august, 9), ("c2", july, 3), ("c1", None, 4))
    got = restated_clinic_months(old, new, "2024-08-15 00:00:00").collect()
    assert {tuple(r) for r in got} == {("c1", june, "total_appointments", 5, 7, 2), ("c2", july, "total_appointments", 0, 3, 3)}
