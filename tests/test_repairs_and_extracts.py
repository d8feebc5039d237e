"""Repairs of the raw tables and extracts, over a few rows made up for the tests."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from somnus import jobs, schemas
from somnus.functions.masking import mask_string
from somnus.plans import extracts, loads, repair, retries
from somnus.plans.model import ClinicModel

DAY = lambda d, h=0: dt.datetime(2024, 1, d, h)


def test_lost_rows_come_back_once(spark, tmp_path):
    names = [n for n, _ in schemas.APPOINTMENTS.columns]

    def row(i, created, received, **others):
        values = {"appointment_id": i, "created_at": created, **others}
        return (*(values.get(n) for n in names), received)
    rows = [row("a", DAY(2), DAY(3)), row("b", DAY(4), DAY(5)),
            row("late", DAY(1), DAY(5), notes="x"), row("late", DAY(1), DAY(6), notes="y"),   # below the mark, twice
            row("undated", None, DAY(6), patient_id="p"), row("undated", None, DAY(6), clinic_id="p"),
            row("b", DAY(4), DAY(6)),                                                        # stored already
            row(None, DAY(7), DAY(7), notes="x"), row(None, DAY(7), DAY(7), notes="y"), row("good", DAY(7), DAY(7))]
    kind = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schemas.APPOINTMENTS.landing_schema) + ">"
    landing = spark.createDataFrame(rows, kind[7:-1] + ",received_at:timestamp_ntz")
    wh, table = loads.Warehouse(spark, str(tmp_path)), schemas.APPOINTMENTS
    loads.record(wh, [loads.ingest_incremental(wh, table, landing, "f")])
    stored = Counter(map(tuple, wh.read_raw(table).collect()))
    assert sorted(r[0] for r in stored) == ["a", "b"]
    run = lambda: tuple(repair.backfill_late_rows(wh, {"appointments": landing}, {"appointments": "f"}).first())
    assert run() == ("appointments", 2, 4, 1, 6)
    now = Counter(map(tuple, wh.read_raw(table).collect()))
    assert not stored - now
    assert sorted((r[0], r[-1]) for r in now - stored) == [("good", DAY(7)), ("late", DAY(5)), ("undated", DAY(6)), ("undated", DAY(6))]
    assert run() == ("appointments", 6, 0, 1, 6)
    assert wh.current_mark(table) == DAY(7)
    assert wh.quarantine("appointments").read().count() == 1
    assert wh.log.read().where("status = 'success'").agg(F.sum("rows_ingested")).first()[0] == 6


def test_refused_delivery_takes_its_place_when_sent_again(spark, tmp_path):
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PATIENTS.landing_schema) + ", received_at timestamp_ntz"
    frame = lambda *rows: spark.createDataFrame([(i, *[None] * 9, updated, received) for i, updated, received in rows], kind)
    second = frame(("b", DAY(2), DAY(3)), ("c", DAY(3), DAY(3)))
    sent = frame(("a", DAY(1), DAY(2)), ("b", DAY(2), DAY(3)), ("c", DAY(3), DAY(3)), (None, DAY(3), DAY(3)),
                 ("d", DAY(4), DAY(4)), ("e", DAY(5), DAY(5)), ("x" * 40, DAY(5), DAY(5)), ("late", DAY(3), DAY(6)))
    told = []

    def send_again(refused):
        told.extend(sorted(r[0] for r in refused.collect()))
        return second
    wh = loads.Warehouse(spark, str(tmp_path))
    assert retries.load_with_retry(wh, schemas.PATIENTS, sent, "f", send_again) == ("patients", 5, 6, 2, 4)
    assert told == [DAY(3), DAY(5)]
    assert sorted(r[0] for r in wh.read_raw(schemas.PATIENTS).collect()) == ["a", "b", "c", "d"]
    log = [(r["ingested_at"], r["rows_ingested"], r["status"], bool(r["error_message"])) for r in wh.log.read().collect()]
    assert sorted(log) == [(DAY(2), 1, "success", False), (DAY(3), 0, "failed", True), (DAY(3), 2, "success", False),
                           (DAY(4), 1, "success", False), (DAY(5), 0, "failed", True), (DAY(6), 0, "success", False)]


def test_no_released_profile_is_rare(spark):
    def study(i, patient, score=12.5, clinic="C1", status="completed", created=1, day=dt.date(2024, 5, 1)):
        return (i, patient, clinic, day, "psg", status, score, 88.5, DAY(created))
    studies = [study("s1", "p1", created=1, score=1.0), study("s1", "p1", created=2), study("s2", "p2", score=None),
               study("s3", "p3"), study("s4", "p3"), study("s5", "p4", clinic="C9"), study("s6", "p1", status="pending"),
               study("s7", "unknown"), study("s8", "p5"), study("s9", "p6"), study("s10", "p1", day=None)]
    patients = [("p1", dt.date(1984, 5, 1), "F"), ("p2", dt.date(1975, 1, 1), "F"), ("p3", dt.date(1984, 5, 2), "F"),
                ("p4", dt.date(1980, 1, 1), "F"), ("p5", None, None), ("p6", dt.date(2025, 1, 1), None)]
    frame = lambda rows, kind: spark.createDataFrame(rows, kind)
    got = extracts.deidentified_study_extract(
        frame(studies, "study_id string, patient_id string, clinic_id string, study_date date, study_type string, "
                       "status string, ahi_score double, spo2_nadir double, created_at timestamp_ntz"),
        frame(patients, "patient_id string, date_of_birth date, gender string"),
        frame([("C1", " on"), ("C1", "QC"), ("C2", None)], "clinic_id string, province string"), k=2)
    # p1 and p2 are in their forties, p3 alone is 39, p4's clinic is unknown
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("40-49", "F", "ON", 2024, "psg", "mild", 13, 89), ("40-49", "F", "ON", 2024, "psg", "unknown", None, 89),
        (None, None, "ON", 2024, "psg", "mild", 13, 89), (None, None, "ON", 2024, "psg", "mild", 13, 89)], key=str)


def test_extracts_hold_each_clinic_alone(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    tables = jobs.published_models(ClinicModel(spark, folder))
    found = {(r["clinic_id"], r["table_name"]): r["row_count"]
             for r in extracts.clinic_scoped_extracts(tables, f"{tmp_path}/out", "CLINIC_ROLE").collect()}
    clinics = {r["clinic_id"]: r["clinic_sk"] for r in tables["dim_clinics"].collect()}
    assert set(found) == {(c, t) for c in clinics for t in extracts.CLINIC_TABLES}
    for name in extracts.CLINIC_TABLES:
        rows = Counter(r[0] for r in tables[name].where("clinic_sk is not null").select("clinic_sk").collect())
        assert {c: found[c, name] for c in clinics} == {c: rows[sk] for c, sk in clinics.items()}
    some = next(c for c in clinics if found[c, "dim_patients"])
    extract = spark.read.parquet(f"{tmp_path}/out/dim_patients/clinic={clinics[some]}")
    assert {r[0] for r in extract.select("clinic_sk").distinct().collect()} == {clinics[some]}
    masked = tables["dim_patients"].where(F.col("clinic_id") == some).select(mask_string("email_hash", "CLINIC_ROLE"))
    assert Counter(map(tuple, masked.collect())) == Counter(map(tuple, extract.select("email_hash").collect()))
