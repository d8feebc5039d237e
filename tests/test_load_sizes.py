"""What loads and models shuffle and hold in memory as their tables grow."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F, types as T

from somnus import schemas
from somnus.operators import compaction
from somnus.operators.incremental import replay_deliveries
from somnus.operators.sinks import append_rows, batch_folders, read_table
from somnus.plans import model, models
from somnus.plans.loads import Warehouse, load_snapshot


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_not_shuffled_to_their_delivery(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
                                 "id long, received_at timestamp_ntz, m timestamp_ntz")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables above it
    try:
        found = plan(replay_deliveries(rows, "m", "received_at"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in found and "SortMergeJoin" not in found


def test_no_show_cases_are_built_once(spark):
    day = dt.date(2024, 6, 1)
    visits = [(f"a{i}", f"p{i % 7}", "C1", "initial_consult", day + dt.timedelta(days=i % 60), dt.datetime(2024, 5, 1),
               "no_show" if i % 3 else "completed") for i in range(80)]
    visits = spark.createDataFrame(visits, "appointment_id string, patient_id string, clinic_id string, appointment_type string, "
                                           "appointment_date date, created_at timestamp_ntz, status string")
    people = spark.createDataFrame([(f"p{i}", dt.date(1980, 1, 1), "F") for i in range(7)],
                                   "patient_id string, date_of_birth date, gender string")
    scored = models.no_show_model(visits, people)
    assert scored.count() == sum(1 for i in range(80) if i % 60 >= 30)
    assert "Exchange" not in plan(scored)


def test_rows_of_a_rewrite_are_chosen_once(spark, tmp_path):
    path, schema = f"{tmp_path}/t", T.StructType().add("id", "long").add("at", "timestamp_ntz")
    rows = spark.range(2000).select("id", F.lit("2024-01-01").cast("timestamp_ntz").alias("at"))
    append_rows(rows, path)
    # a choice that differs each time it is made would not match its own copy
    differs = F.udf(lambda: __import__("random").random() < 0.5, "boolean").asNondeterministic()
    compaction.rewrite(spark, path, schema, "at", batch_folders(spark, path), keep=lambda found: found.where(differs()))
    assert 0 < read_table(spark, path, schema).count() < 2000


def test_a_snapshot_is_parsed_once(spark, tmp_path):
    parsed = spark.sparkContext.accumulator(0)

    def parse(frames):
        for frame in frames:
            parsed.add(len(frame))
            yield frame

    clinics = spark.createDataFrame([("C1", "One", "Town", "X"), ("C2", "Two", "Town", "X")], schemas.CLINICS.landing_schema)
    wh = Warehouse(spark, str(tmp_path))
    entry = load_snapshot(wh, schemas.CLINICS, clinics.mapInPandas(parse, clinics.schema), "clinics").first()
    assert (entry["status"], entry["rows_ingested"], parsed.value) == ("success", 2, 2)


def test_models_store_marks_and_no_second_copy_of_the_rows(spark, monkeypatch):
    table, at = schemas.APPOINTMENTS, dt.datetime(2024, 1, 2)
    rows = spark.createDataFrame([(f"a{i}", at - dt.timedelta(days=1), at) for i in range(50)],
                                 "appointment_id string, created_at timestamp_ntz, received_at timestamp_ntz")
    rows = rows.select(*[F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in table.columns],
                       "received_at")
    kept, store = [], model.stored
    monkeypatch.setattr(model, "stored", lambda df, purpose: kept.append(store(df, purpose)) or kept[-1])
    clinic = model.ClinicModel(spark, "", store_marks=True)
    monkeypatch.setattr(clinic, "landing", lambda table: rows)
    assert clinic.raw("appointments").count() == 50
    assert [df.count() for df in kept] == [1]
