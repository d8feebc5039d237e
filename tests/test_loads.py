"""Laws of the load and publish jobs, over landing tables read straight from Parquet."""

import tempfile

from pyspark.sql import functions as F

from somnus import schemas
from somnus.plans import loads
from somnus.plans.model import ClinicModel, WarehouseModel
from somnus.sources.landing import read_source


def fresh_warehouse(spark):
    return loads.Warehouse(spark, tempfile.mkdtemp(prefix="somnus-test-wh-"))


def landings(spark, root):
    return ({t.name: read_source(spark, root, t) for t in schemas.SCHEDULED_SOURCES},
            {t.name: f"{root}/{t.name}.parquet" for t in schemas.SCHEDULED_SOURCES})


def test_rerun_appends_nothing_and_reloads_billing(spark, data_root):
    root = f"{data_root}/sf0.001"
    wh = fresh_warehouse(spark)
    frames, files = landings(spark, root)
    first = {r["source_name"]: (r["rows_ingested"], r["status"])
             for r in loads.ingest_all_sources(wh, frames, files).collect()}
    second = {r["source_name"]: (r["rows_ingested"], r["status"])
              for r in loads.ingest_all_sources(wh, frames, files).collect()}
    assert first == second
    assert all(status == "success" for _, status in first.values())
    model = ClinicModel(spark, root)
    for t in schemas.INCREMENTAL_SOURCES:
        assert first[t.name][0] == model.raw(t.name).count()
    log = wh.log.read()
    assert log.count() == log.select("log_id").distinct().count()
    assert log.agg(F.max("log_id")).first()[0] == log.count()


def test_failing_source_is_isolated(spark, data_root):
    root = f"{data_root}/sf0.001"
    wh = fresh_warehouse(spark)
    frames, files = landings(spark, root)
    # a made-up fault: a text id that cannot be read as a number fails the appointments job
    frames["appointments"] = frames["appointments"].withColumn(
        "duration_minutes", F.concat(F.lit("x"), F.col("appointment_id")).cast("long"))
    out = {r["source_name"]: (r["rows_ingested"], r["status"])
           for r in loads.ingest_all_sources(wh, frames, files).collect()}
    assert out["appointments"] == (0, "failed")
    assert out["sleep_studies"][1] == "success" and out["sleep_studies"][0] > 0
    assert out["billing"][1] == "success" and out["billing"][0] > 0
    failed = wh.log.read().where("source_name = 'appointments'").collect()
    assert [r["status"] for r in failed] == ["failed"] and failed[0]["error_message"]


def test_empty_or_invalid_snapshot_keeps_the_table(spark, data_root):
    root = f"{data_root}/sf0.001"
    wh = fresh_warehouse(spark)
    clinics = read_source(spark, root, schemas.CLINICS)
    loads.load_snapshot(wh, schemas.CLINICS, clinics, "clinics")
    before = sorted(map(tuple, wh.read_raw(schemas.CLINICS).collect()))
    empty = loads.load_snapshot(wh, schemas.CLINICS, clinics.limit(0), "clinics").first()
    assert (empty["status"], empty["rows_ingested"]) == ("success", 0)
    too_long = clinics.withColumn("clinic_id", F.concat(F.col("clinic_id"), F.lit("-overlong")))
    bad = loads.load_snapshot(wh, schemas.CLINICS, too_long, "clinics").first()
    assert (bad["status"], bad["rows_ingested"]) == ("failed", 0)
    assert sorted(map(tuple, wh.read_raw(schemas.CLINICS).collect())) == before


def test_build_twice_gives_identical_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    wh = fresh_warehouse(spark)
    frames, files = landings(spark, root)
    for table in schemas.LOOKUP_SOURCES:
        loads.load_snapshot(wh, table, read_source(spark, root, table), table.name)
    loads.ingest_all_sources(wh, frames, files)
    first = loads.build_analytics(WarehouseModel(spark, wh), wh).collect()
    tables = {n: sorted(map(tuple, wh.analytics(n).read().collect()), key=str)
              for n in ClinicModel.ANALYTICS_TABLES}
    second = loads.build_analytics(WarehouseModel(spark, wh), wh).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    for n in ClinicModel.ANALYTICS_TABLES:
        assert sorted(map(tuple, wh.analytics(n).read().collect()), key=str) == tables[n]


def test_clustered_layout_round_trips_and_prunes(spark, data_root):
    root = f"{data_root}/sf0.01"
    m = ClinicModel(spark, root)
    out = tempfile.mkdtemp(prefix="somnus-test-layout-")
    result = {r["table_name"]: r for r in loads.clustered_write(
        m.fct_appointments, m.fct_sleep_studies, m.stg_billing, out).collect()}
    from somnus.operators.sinks import VersionedTable
    written = VersionedTable(spark, f"{out}/fct_appointments").read()
    src = m.fct_appointments
    assert written.exceptAll(src).count() == 0 and src.exceptAll(written).count() == 0
    assert result["fct_appointments"]["rows_written"] == src.count()
    month = F.lit("2024-03-01").cast("date")
    files_all = written.select(F.col("_metadata.file_path")).distinct().count()
    files_month = (written.where(F.col("appointment_date").between(month, F.last_day(month)))
                   .select(F.col("_metadata.file_path")).distinct().count())
    assert files_month < files_all
    billing = VersionedTable(spark, f"{out}/stg_billing").read()
    paths = [r[0] for r in billing.where(F.col("service_month") == month)
             .select(F.col("_metadata.file_path")).distinct().collect()]
    assert paths and all("service_month=2024-03-01" in p for p in paths)


def test_table_with_a_broken_rule_is_refused(spark, data_root):
    root = f"{data_root}/sf0.001"
    wh = fresh_warehouse(spark)
    clinics = read_source(spark, root, schemas.CLINICS)
    # a made-up fault: one clinic without a name
    broken = clinics.withColumn("clinic_name", F.when(F.col("clinic_id") != clinics.first()["clinic_id"], F.col("clinic_name")))
    frames = {"clinics": broken, "patients": read_source(spark, root, schemas.PATIENTS)}
    found = loads.refuse_violations(wh, frames, {"clinics": "c", "patients": "p"})
    assert {(r["table_name"], r["column_name"], r["rule"]) for r in found.collect()} == {("clinics", "clinic_name", "not_null")}
    assert [(r["source_name"], r["status"]) for r in wh.log.read().collect()] == [("clinics", "failed")]
