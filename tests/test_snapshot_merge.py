"""Merging billing snapshots, over a few rows made up for the tests."""

import datetime as dt

import pytest

from somnus import schemas
from somnus.plans import loads, snapshots


def test_merge_makes_the_table_equal_to_the_snapshot(spark, tmp_path):
    names = [n for n, _ in schemas.BILLING.columns]
    kind = schemas.BILLING.landing_schema

    def sheet(*lines):
        rows = [{"billing_id": i, "amount": amount, "billing_status": status, "created_at": dt.datetime(2024, 1, day) if day else None}
                for i, amount, status, day in lines]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], kind)

    wh = loads.Warehouse(spark, str(tmp_path))
    loads.load_snapshot(wh, schemas.BILLING, sheet(("same", 1.0, None, 1), ("twice", 2.0, "paid", 1), ("twice", 2.0, "paid", 1),
                                                   ("gone", 3.0, "paid", 1), ("fixed", 4.0, "pending", 1)), "f", "2024-01-02 00:00:00")
    new = sheet(("same", 1.0, None, 1), ("twice", 2.0, "paid", 1), ("fixed", 4.0, "pending", None), ("fixed", 5.0, "paid", 2),
                ("new", float("nan"), "paid", 3))
    merge = lambda rows: sorted(map(tuple, snapshots.merge_billing_snapshot(wh, rows, "f", "2024-02-01 00:00:00").collect()))
    table = lambda: sorted((r["billing_id"], r["amount"], r["_ingested_at"].month) for r in wh.read_raw(schemas.BILLING).collect())
    assert merge(new) == [("fixed", "update", 4.0, 5.0, "pending", "paid"), ("gone", "delete", 3.0, None, "paid", None),
                          ("new", "insert", None, None, None, "paid")]
    after = [("fixed", 5.0, 2), ("new", None, 2), ("same", 1.0, 1), ("twice", 2.0, 1)]
    assert table() == after
    versions = wh.snapshot("billing").committed_versions()
    assert merge(new) == [] and merge(new.where("false")) == []
    with pytest.raises(ValueError, match="previous table is kept"):
        merge(sheet((None, 1.0, "paid", 1)))
    assert table() == after and wh.snapshot("billing").committed_versions() == versions
    assert sorted((r["rows_ingested"], r["status"]) for r in wh.log.read().collect()) == [
        (0, "failed"), (0, "success"), (0, "success"), (2, "success")]
