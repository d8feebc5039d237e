"""The set-based delivery replay equals loading deliveries one by one."""

import datetime as dt
import random

from pyspark.sql import functions as F

from somnus import schemas
from somnus.operators.incremental import filter_incremental, replay_deliveries
from somnus.plans.raw import raw_incremental
from somnus.sources.landing import read_source


def sequential(rows, failed_deliveries=(), initial=None):
    """Brute force: load each delivery in order against the target's mark."""
    kept, mark = [], initial
    for delivery in sorted({r[1] for r in rows}):
        batch = [r for r in rows if r[1] == delivery]
        if delivery in failed_deliveries:
            continue
        new = [r for r in batch if mark is None or (r[2] is not None and r[2] > mark)]
        kept.extend(new)
        values = [r[2] for r in kept if r[2] is not None]
        mark = max(values + ([initial] if initial else [])) if values else initial
    return sorted(kept, key=lambda r: r[0])


def test_replay_matches_sequential_loading(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        delivery = base + dt.timedelta(hours=rnd.randrange(60))
        mark = None if rnd.random() < 0.05 else delivery - dt.timedelta(hours=rnd.randrange(-2, 40))
        rows.append((i, delivery, mark, "x" * (40 if rnd.random() < 0.01 else 3)))
    df = spark.createDataFrame(rows, "id long, received_at timestamp_ntz, m timestamp_ntz, v string")
    failed_flag = F.length("v") > 30
    failed = {r[1] for r in rows if len(r[3]) > 30}
    for initial in (None, base + dt.timedelta(hours=20)):
        out = replay_deliveries(df, "m", "received_at", failed_flag, initial_mark=initial)
        got = sorted(tuple(r) for r in out.where("_kept").select("id", "received_at", "m", "v")
                     .collect())
        assert got == [tuple(r) for r in sequential(rows, failed, initial)]


def test_first_delivery_without_marks_loads_everything(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, None), (2, t, None), (3, t + dt.timedelta(hours=1), None),
            (4, t + dt.timedelta(hours=2), t), (5, t + dt.timedelta(hours=3), t)]
    df = spark.createDataFrame(rows, "id long, received_at timestamp_ntz, m timestamp_ntz")
    kept = sorted(r["id"] for r in replay_deliveries(df, "m", "received_at").where("_kept").collect())
    # no mark exists until delivery 4 loads a value; the tie in delivery 5 is dropped
    assert kept == [1, 2, 3, 4]


def test_filter_incremental_edges(spark):
    t = dt.datetime(2024, 6, 30, 12)
    rows = [(1, t - dt.timedelta(seconds=1)), (2, t), (3, t + dt.timedelta(microseconds=1)), (4, None)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    assert [r[0] for r in filter_incremental(df, "created_at", t).collect()] == [3]
    assert sorted(r[0] for r in filter_incremental(df, "created_at", None).collect()) == [1, 2, 3, 4]


def test_raw_tables_match_sequential_on_odd_data(spark, data_root):
    landing = read_source(spark, f"{data_root}/odd", schemas.APPOINTMENTS)
    got = (raw_incremental(landing, schemas.APPOINTMENTS)
           .select("appointment_id", "_ingested_at", "created_at", "status").collect())
    rows = [(r["appointment_id"], r["received_at"], r["created_at"], r["status"])
            for r in landing.collect()]
    expected = sequential(rows)
    def key(r):
        return (r[0], str(r[1]), str(r[2]), str(r[3]))
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
