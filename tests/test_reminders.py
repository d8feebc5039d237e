"""Unanswered reminders from a stream of changes that are made up for the tests."""

import datetime as dt
from collections import defaultdict
from random import Random

from somnus.streaming import reminders
from somnus.streaming.changes import CHANGE_SCHEMA

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 3, 1)
VISITS = "appointment_id string, patient_id string, clinic_id string, created_at timestamp_ntz"


def expected(changes, newest):
    found, answers = set(), defaultdict(set)
    for _, visit, kind, at, _, received in changes:
        if visit is None or at is None or received - at > 48 * HOUR:
            continue
        kind = (kind or "").strip().lower()
        if kind == "reminder_sent":
            found.add((visit, at))
        elif kind in ("confirmed", "rescheduled", "cancelled"):
            answers[visit].add(at)
    return sorted((v, at) for v, at in found
                  if at <= newest - 72 * HOUR and not any(at <= a <= at + 24 * HOUR for a in answers[v]))


def test_stream_equals_one_look_at_all_changes(spark, tmp_path):
    rng, changes = Random(5), []
    for i in range(600):
        at = START + rng.randrange(0, 24 * 14) * HOUR
        kind = rng.choice(["reminder_sent", " Reminder_Sent ", "confirmed", "cancelled", "completed", None, "rescheduled"])
        row = (f"c{i}", rng.choice([None, *"abcdefghijklmnopqrst"]), kind, None if i % 50 == 0 else at, None,
               at + rng.choice([0, 1, 24, 48, 49, 90]) * HOUR)
        changes += [row] * rng.choice([1, 1, 2])
    changes += [("h1", "hot", "reminder_sent", START, None, START), ("h2", "hot", "confirmed", START + 24 * HOUR, None, START + 72 * HOUR),
                ("e1", "edge", "reminder_sent", START, None, START), ("e2", "edge", "confirmed", START + 25 * HOUR, None, START + 30 * HOUR)]
    changes.sort(key=lambda c: c[-1])
    visits = spark.createDataFrame(
        [("a", "p2", "C1", START), ("a", "p1", "C2", START), ("a", "p0", "C3", None), ("b", None, None, None),
         ("edge", None, "C1", START), ("edge", "p9", None, START), ("edge", "p9", "C4", START)], VISITS)
    feed, cuts = f"{tmp_path}/feed", [0, 150, 151, 400, len(changes)]
    emitted = []
    for low, high in zip(cuts, cuts[1:]):  # each run restarts from the checkpoint
        spark.createDataFrame(changes[low:high], CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        ledger = reminders.stream_unanswered_reminders(spark, feed, visits, f"{tmp_path}/state")
        rows = sorted(map(tuple, ledger.read("unanswered", reminders.UNANSWERED_SCHEMA).collect()), key=str)
        assert not set(emitted) - set(rows)  # nothing is withdrawn
        emitted = rows
    assert sorted(r[:2] for r in emitted) == expected(changes, changes[-1][-1])
    of = {r[0]: r[2:] for r in emitted}
    assert of["a"] == ("C2", "p1") and of["edge"] == ("C4", "p9") and of["b"] == of["c"] == (None, None)
    still_open = ledger.read("open", reminders.OPEN_SCHEMA, last_only=True)
    assert all(r["changed_at"] > changes[-1][-1] - 72 * HOUR for r in still_open.collect())
