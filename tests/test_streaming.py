"""Streaming jobs over small delivery files, with a stop and restart."""

import datetime as dt
import json
import os

import pytest
from somnus.plans.patients import latest_patients


def write_json(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("[\n" + ",\n".join(json.dumps(r) for r in rows) + "\n]")


def appt(i, received, created, clinic="C1", kind="initial_consult", status="scheduled"):
    # appointment rows are made up for the test
    return {"appointment_id": f"a{i}", "patient_id": "p", "clinic_id": clinic,
            "clinician_id": None, "appointment_date": "2024-02-01", "appointment_type": kind,
            "status": status, "duration_minutes": 30, "created_at": created,
            "received_at": received}


def deliveries():
    return [
        [appt(1, "2024-01-01T10:00:00", "2024-01-01T09:00:00"),
         appt(1, "2024-01-01T10:00:00", "2024-01-01T09:00:00")],          # repeated inside one delivery
        [appt(2, "2024-01-04T10:00:00", "2024-01-04T09:00:00", kind=" Follow_Up "),
         appt(1, "2024-01-04T10:00:00", "2024-01-01T09:00:00", status="completed")],  # re-sent
        [appt(3, "2024-01-05T10:00:00", "2024-01-01T08:00:00"),           # 3 days late: dropped
         appt(4, "2024-01-05T10:00:00", "2024-01-03T12:00:00"),           # within 48 hours: kept
         appt(5, "2024-01-05T10:00:00", None)],                           # no event time: dropped
    ]


def run_twice(tmp_path, job):
    files = f"{tmp_path}/files"
    batches = deliveries()
    write_json(f"{files}/d1.json", batches[0])
    write_json(f"{files}/d2.json", batches[1])
    job(files)
    write_json(f"{files}/d3.json", batches[2])
    return job(files)


def test_batch_sent_again_emits_nothing(spark, tmp_path):
    from somnus.streaming.first_arrivals import FirstArrivals
    rows = spark.createDataFrame([("a", 2, "later"), ("a", 1, "first"), ("b", 1, "only")], "id string, at int, note string")
    arrivals = FirstArrivals(spark, f"{tmp_path}/arrivals", rows.schema, "id", "at")
    for batch in (rows, rows, rows.where("at = 2"), rows.limit(0)):
        arrivals.add(batch)
    assert sorted(map(tuple, arrivals.read().collect())) == [("a", 1, "first"), ("b", 1, "only")]


def note_free(i, received, created):
    return {**appt(i, received, created), "notes": None}
