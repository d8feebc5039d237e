"""Rows that are easily lost: null marks, odd time text, unfinished appends, long chains of links."""

import datetime as dt

import pytest

from somnus.functions.dates import parse_iso_wallclock
from somnus.operators.graph import connected_components
from somnus.operators.incremental import replay_deliveries
from somnus.operators.sinks import append_rows, read_or_empty
from somnus.plans import masking
from somnus.session import run_folder


def test_rows_without_a_mark_are_dropped_not_unknown(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, day[0], day[0]), (2, None, day[0]), (3, None, day[1]), (4, day[2], day[1])]
    df = spark.createDataFrame(rows, "id int, mark timestamp_ntz, received_at timestamp_ntz")
    kept = {r["id"]: r["_kept"] for r in replay_deliveries(df, "mark", "received_at").collect()}
    assert kept == {1: True, 2: True, 3: False, 4: True}


@pytest.mark.parametrize("text, good", [("2024-01-02T03:04:05", True), ("2024-01-02T03:04:05\n", False), ("2024-01-02\n", False)])
def test_text_ending_in_a_line_break_is_no_time(spark, text, good):
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_wallclock("t").alias("v")).first()["v"]
    assert (got is not None) == good


def test_unfinished_appends_are_not_read(spark):
    path = run_folder(spark, "append-test")
    rows = spark.range(3)
    assert read_or_empty(spark, path, rows.schema).count() == 0
    append_rows(rows, path)
    # made up for the test: files of an append that never committed
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        rows.write.parquet(f"{path}/batch-99999999-crashed")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert read_or_empty(spark, path, rows.schema).count() == 3


def test_a_chain_of_ten_thousand_ids_is_one_group(spark):
    ids = [f"{i * 7919 % 10_000:05d}" for i in range(10_000)]
    edges = [(n, k) for i, n in enumerate(ids) for k in (i, i + 1)] + [("x", 20_000), ("y", 20_000), ("z", 20_001)]
    found = connected_components(spark.createDataFrame(edges, "node string, key int"), "node", "key").collect()
    assert len(found) == 10_003
    assert {r["component"] for r in found} == {"00000", "x", "z"}


def test_privileged_roles_see_the_values(spark):
    dim = spark.createDataFrame([("p", dt.date(1980, 1, 2), "e", "f")],
                                "patient_sk string, date_of_birth date, email_hash string, phone_hash string")
    views = masking.publish_masked_views(dim, ["SYSADMIN", "CLINIC_ROLE"])
    assert spark.table(views["SYSADMIN"]).collect() == dim.collect()
    assert spark.table(views["CLINIC_ROLE"]).first()["date_of_birth"] is None
