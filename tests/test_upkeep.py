"""Compaction of raw tables and erasure of patients, over rows that are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from somnus import schemas
from somnus.operators import compaction
from somnus.operators.sinks import append_rows, batch_folders, read_table, replaced_folders
from somnus.plans import loads, upkeep
from somnus.plans.model import WarehouseModel

KIND = "id long, note string, at timestamp_ntz"
at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_files_are_full_and_rows_stay(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    frame = lambda rows: spark.createDataFrame(rows, KIND)
    schema = frame([]).schema
    rows = [(i % 90, None if i % 7 else "x", at(i // 3)) for i in range(150)] + [(1, "same", at(60))] * 110 + [(2, None, None)]
    for start in range(0, len(rows), 87):
        append_rows(frame(rows[start:start + 87]).repartition(5), path, f"load{start}")
    read = lambda: Counter(map(tuple, read_table(spark, path, schema).collect()))

    def sizes():
        files = sorted(compaction.files_with_rows(spark, path, schema, "at").collect(), key=lambda r: (str(r["low"] or ""), str(r["high"])))
        assert all(a["high"] <= b["low"] for a, b in zip(files, files[1:]) if a["high"] and b["low"])
        return [r["n"] for r in files]

    with monkeypatch.context() as m:  # a run that finds other rows than before changes nothing
        m.setattr(compaction, "row_digest", lambda df, seen=[]: seen.append(1) or len(seen))
        with pytest.raises(RuntimeError):
            compaction.compact(spark, path, schema, "at", max_rows=100)
    assert read() == Counter(rows)
    total, before, after = compaction.compact(spark, path, schema, "at", max_rows=100)
    assert (total, after) == (len(rows), 3) and before > 10 and read() == Counter(rows)
    assert max(sizes()) <= 100 and sum(n < 50 for n in sizes()) <= 1
    folders = batch_folders(spark, path)
    assert compaction.compact(spark, path, schema, "at", max_rows=100) == (total, after, after)
    assert batch_folders(spark, path) == folders and len(replaced_folders(spark, path)) == 3
    assert append_rows(frame(rows[:87]), path, "load0") == 0  # a replaced batch is still known
    late = [(i, "late", at(500)) for i in range(20)]
    append_rows(frame(late[:10]), path), append_rows(frame(late[10:]), path)
    assert compaction.compact(spark, path, schema, "at", max_rows=100)[2] == 4
    assert batch_folders(spark, path)[0] == folders[0]  # full files stay where they are
    assert read() == Counter(rows + late)


def test_erased_patients_stay_away(spark, tmp_path):
    wh = loads.Warehouse(spark, str(tmp_path))

    def load(table, rows, hour):
        names = [n for n, _ in table.columns]
        schema = schemas.struct([*table.columns, *([("received_at", schemas.TS)] if table.mark_column else [])])
        values = [tuple(r.get(n) for n in names) + ((at(hour),) if table.mark_column else ()) for r in rows]
        landing = spark.createDataFrame(values, schema)
        loads.record(wh, [(loads.ingest_incremental if table.mark_column else loads.load_snapshot)(wh, table, landing, "f")])

    def ids():
        return {t.name: sorted(r[0] for r in wh.read_raw(t).select(t.id_column).collect()) for t in schemas.SCHEDULED_SOURCES}

    load(schemas.CLINICS, [{"clinic_id": "C1", "clinic_name": "One"}], 0)
    load(schemas.CLINICIANS, [{"clinician_id": "D1", "clinic_id": "C1"}], 0)
    person = lambda i, h: {"patient_id": i, "clinic_id": "C1", "updated_at": at(h), "created_at": at(h)}
    visit = lambda i, p, h: {"appointment_id": i, "patient_id": p, "clinic_id": "C1", "appointment_date": at(h).date(), "created_at": at(h)}
    bill = lambda i, p, a: {"billing_id": i, "patient_id": p, "appointment_id": a, "clinic_id": "C1", "service_date": at(0).date()}
    note = lambda i, p, a, h: {"note_id": i, "patient_id": p, "appointment_id": a, "created_at": at(h)}
    bills = [bill("b1", None, "a1"), bill("b2", "keep", "a1"), bill("b3", "gone", None), bill("b4", None, "a2"), bill("b5", None, None)]
    load(schemas.PATIENTS, [person("keep", 1), person("gone", 1), person("gone", 2), person("Gone", 2)], 3)
    load(schemas.APPOINTMENTS, [visit("a1", "gone", 1), visit("a2", "keep", 1), visit("a3", None, 1)], 3)
    load(schemas.CLINICIAN_NOTES, [note("n1", None, "a1", 1), note("n2", "keep", "a1", 1), note("n3", None, "a3", 1)], 3)
    load(schemas.BILLING, bills, 3)
    requests = spark.createDataFrame([("gone",), ("nobody",), (None,)], "patient_id string")
    erase = lambda: {tuple(r) for r in upkeep.erase_patient_data(wh, requests).collect()}
    assert erase() == {("patients", 4, 2, 2), ("appointments", 3, 1, 2), ("sleep_studies", 0, 0, 0),
                       ("clinician_notes", 3, 1, 2), ("billing", 5, 2, 3)}
    left = {"patients": ["Gone", "keep"], "appointments": ["a2", "a3"], "sleep_studies": [], "clinician_notes": ["n2", "n3"],
            "billing": ["b2", "b4", "b5"]}
    assert ids() == left
    for name in WarehouseModel.ANALYTICS_TABLES:
        table = wh.analytics(name).read()
        for column in {"patient_id", "patient_sk"} & set(table.columns):
            assert not table.where((F.col(column) == "gone") | (F.col(column) == F.md5(F.lit("gone")))).count()
    load(schemas.PATIENTS, [person("gone", 9), person("new", 9)], 10)
    load(schemas.APPOINTMENTS, [visit("a9", "gone", 9), visit("a10", "new", 9)], 10)
    load(schemas.CLINICIAN_NOTES, [note("n9", None, "a9", 9), note("n10", None, "a10", 9)], 10)
    load(schemas.BILLING, bills, 10)
    now = {**left, "patients": ["Gone", "keep", "new"], "appointments": ["a10", "a2", "a3"], "clinician_notes": ["n10", "n2", "n3"]}
    assert ids() == now
    assert all(row[2] == 0 for row in erase()) and ids() == now
