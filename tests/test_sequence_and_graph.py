"""Bucketed next-row lookup and connected components against brute force."""

import datetime as dt
import random

from pyspark.sql import Window, functions as F

from somnus.operators.graph import connected_components
from somnus.operators.sequence import next_in_sequence


def test_next_in_sequence_matches_a_plain_window(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(1500):
        # one hot key holding about a third of the rows, plus null keys and dates
        g = "hot" if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else f"p{rnd.randrange(60)}")
        day = None if rnd.random() < 0.03 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(40))
        rows.append((f"{rnd.randrange(16**4):04x}-{i}", g, day, rnd.choice(["a", "b", None])))
    rows += [rows[0], rows[1]]  # exact repeats
    df = spark.createDataFrame(rows, "id string, g string, d date, t string")
    w = Window.partitionBy("g").orderBy(F.col("d").asc_nulls_last(), "id", F.col("t").asc_nulls_first())
    want = sorted(map(tuple, df.select("*", F.lead("d").over(w).alias("next_d"),
                                       F.lead("t").over(w).alias("next_t")).collect()), key=str)
    got = next_in_sequence(df, "g", "d", "id", ["d", "t"])
    assert sorted(map(tuple, got.collect()), key=str) == want


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    edges = [(f"n{rnd.randrange(300):03d}", f"k{rnd.randrange(220)}") for _ in range(400)]
    # a long chain needs several rounds
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(30)]
    edges += [(f"c{i + 1:03d}", f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "key").collect()}
    assert got == union_find(edges)


def test_next_visit_on_real_visits_reads_them_twice_at_most(spark, data_root):
    from somnus.plans.model import ClinicModel
    from somnus.plans.reference_sql import NEXT_APPOINTMENT_LEAD
    from tests.oracle import assert_same, duckdb_rows
    root = f"{data_root}/sf0.01"
    model = ClinicModel(spark, root)
    got = next_in_sequence(model.stg_appointments, "patient_id", "appointment_date", "appointment_id",
                           ["appointment_date", "appointment_type"])
    got = got.select("appointment_id", "patient_id", "appointment_date", "appointment_type",
                     "next_appointment_date", "next_appointment_type")
    assert_same(got.collect(), duckdb_rows(root, NEXT_APPOINTMENT_LEAD))
    # the load rule reads the landing rows once for the marks and once for the rows
    plan = model.fct_appointments._jdf.queryExecution().sparkPlan().toString()
    assert 1 <= plan.count("appointments.parquet") <= 2
