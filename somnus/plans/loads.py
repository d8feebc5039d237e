"""Load jobs: lookups and snapshots by full refresh, incremental sources by
high-water mark, every attempt audited, and the model build on top.

A ``Warehouse`` is a folder with three layers: ``raw/<table>`` (Parquet;
incremental tables are appended to, snapshot tables are versioned and
replaced atomically), ``raw/ingestion_log`` (append-only) and
``analytics/<table>`` (versioned, replaced in full on every build).  Staging
objects are published as temporary views.

Load jobs read whole batches of delivery files at once and reproduce the
result of loading the deliveries one by one in arrival order (see
``operators.incremental.replay_deliveries``).  Only the current mark and the
per-delivery audit rows (one row per delivery) reach the driver's control
flow; all row work runs on executors.
"""

from __future__ import annotations

import traceback
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from somnus import schemas
from somnus.functions.dates import ts_lit
from somnus.operators.audit_log import AuditLog, MAX_ERROR_CHARS
from somnus.operators.conform import row_violates, violations
from somnus.operators.erased import ErasedIds
from somnus.operators.sinks import VersionedTable, append_rows, batch_folders, path_exists, read_or_empty
from somnus.plans import checks
from somnus.plans.deliveries import delivery_audit
from somnus.plans.model import ClinicModel, WarehouseModel
from somnus.plans.raw import DEFAULT_RUN_TS, load_marks, raw_from_replay, raw_snapshot, with_marks
from somnus.session import stored

REPAIR = "-repair"  # ends the names of batches that add rows below the load mark
AUDIT_COLUMNS = ["source_name", "file_name", "rows_ingested", "ingested_at", "status",
                 "error_message"]


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def snapshot(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.raw_path(name))

    def analytics(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/analytics/{name}")

    def quarantine(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/quarantine/{name}")

    @property
    def erased(self) -> ErasedIds:
        """The patients whose rows no load may bring back."""
        return ErasedIds(self.spark, f"{self.root}/erased_ids")

    @property
    def log(self) -> AuditLog:
        return AuditLog(self.spark, self.raw_path("ingestion_log"))

    def current_mark(self, table: schemas.RawTable):
        """The largest loaded value of the source's mark column, or None.

        Every load only adds rows above the previous mark (or, while there
        is none, rows of any mark), so the mark is the maximum of the newest
        batch folder that holds a value: only that folder is scanned, not the
        table's whole history.  Repairs add rows of any mark, so their folders
        are always read.  This assumes one writer per table.
        """
        folders = batch_folders(self.spark, self.raw_path(table.name))
        repairs = [f for f in folders if f.endswith(REPAIR)]

        def largest(*paths):
            return (self.spark.read.schema(table.raw_schema).parquet(*paths)
                    .agg(F.max(table.mark_column)).first()[0])

        found = [largest(*repairs)] if repairs else []
        for folder in reversed([f for f in folders if f not in repairs]):
            value = largest(folder)
            if value is not None:
                found.append(value)
                break
        return max((v for v in found if v is not None), default=None)

    def read_raw(self, table: schemas.RawTable) -> DataFrame:
        if table.mark_column:
            return read_or_empty(self.spark, self.raw_path(table.name), table.raw_schema)
        return self.snapshot(table.name).read(table.raw_schema)


def _entry(spark, source: str, file_name: str, rows: int, at, status: str, error=None):
    row = [(source, file_name, int(rows), status,
            None if error is None else str(error)[:MAX_ERROR_CHARS])]
    df = spark.createDataFrame(row, "source_name string, file_name string, rows_ingested long, "
                                    "status string, error_message string")
    return df.select("source_name", "file_name", "rows_ingested", ts_lit(at).alias("ingested_at"),
                     "status", "error_message")


def ingest_incremental(wh: Warehouse, table: schemas.RawTable, landing: DataFrame,
                       file_name: str, run_ts=DEFAULT_RUN_TS, on_error: str = "report",
                       load_id: str | None = None, parse_once: bool = True) -> DataFrame:
    """Append the new rows of every delivery in ``landing``; return its audit entries.

    ``landing`` has the source's landing columns plus ``received_at``.  A
    failure of the whole job yields one failed entry stamped ``run_ts``; with
    ``on_error="raise"`` the entry is recorded and the error goes to the caller,
    who can send the same deliveries again.  With a ``load_id`` the marks that the
    load rule applies are kept in the warehouse, so a load that is repeated after a
    crash appends the same rows, once, whatever the mark is by then.  The rows are
    stored first, so that files are parsed once; ``parse_once=False`` leaves that out
    for rows that come from stored tables.
    """
    spark = wh.spark
    try:
        parsed = stored(landing, f"parsed-{table.name}") if parse_once else landing
        replayed = wh.erased.not_kept(with_marks(parsed, table, _marks_once(wh, table, parsed, load_id)), table)
        # audit rows first (one per delivery, materialised), then the append
        entries = delivery_audit(replayed, table.name, F.lit(file_name)).checkpoint(eager=True)
        append_rows(raw_from_replay(replayed, table), wh.raw_path(table.name), load_id)
        return entries.select(*AUDIT_COLUMNS)
    except Exception as exc:  # the failure is recorded, later sources still load
        entry = _entry(spark, table.name, file_name, 0, run_ts, "failed", _describe(exc))
        if on_error == "raise":
            record(wh, [entry])
            raise
        return entry


def _marks_once(wh: Warehouse, table: schemas.RawTable, parsed: DataFrame, load_id: str | None) -> DataFrame:
    """The marks that decide which rows of each delivery are loaded, written once: one row per delivery."""
    known = f"{wh.root}/loads/{load_id}"
    if load_id and path_exists(wh.spark, f"{known}/_SUCCESS"):
        return wh.spark.read.parquet(known)
    marks = load_marks(parsed, table, initial_mark=wh.current_mark(table))
    if not load_id:
        return stored(marks, f"marks-{table.name}")
    marks.write.mode("overwrite").parquet(known)  # over what a crash left of it
    return wh.spark.read.schema(marks.schema).parquet(known)


def _describe(exc: Exception) -> str:
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


def load_snapshot(wh: Warehouse, table: schemas.RawTable, landing: DataFrame, file_name: str,
                  run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Replace a snapshot table unless the snapshot is empty or breaks a rule.

    The rows are stored first, so that the check and the load parse the files once.
    """
    spark = wh.spark
    try:
        cols = [n for n, _ in table.columns]
        landing = stored(landing, f"parsed-{table.name}")
        if landing.where(row_violates(table, cols)).limit(1).count() > 0:
            raise ValueError(f"{table.name} snapshot breaks a not-null or length rule; "
                             "the previous table is kept")
        rows = wh.snapshot(table.name).replace(raw_snapshot(wh.erased.without(landing, table), table, run_ts))
        return _entry(spark, table.name, file_name, rows, run_ts, "success")
    except Exception as exc:
        return _entry(spark, table.name, file_name, 0, run_ts, "failed", _describe(exc))


def refuse_violations(wh: Warehouse, landings: dict, files: dict, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every not-null or length rule that the landing rows break.

    A table with a broken rule isn't fit to load: that attempt is recorded as failed.
    """
    found = stored(reduce(DataFrame.unionByName, [
        violations(landing, schemas.BY_NAME[name]) for name, landing in landings.items()]), "violations")
    broken = found.groupBy("table_name").count().orderBy("table_name").collect()  # a row per table at most
    if broken:
        record(wh, [_entry(wh.spark, r["table_name"], files[r["table_name"]], 0, run_ts, "failed",
                           f"{r['count']} values break a not-null or length rule") for r in broken])
    return found


def record(wh: Warehouse, entries: list, load_id: str | None = None) -> DataFrame:
    """Append audit entries of one run, numbered after the existing log; those of a ``load_id`` once."""
    return wh.log.append(reduce(DataFrame.unionByName, entries), load_id)


def ingest_all_sources(wh: Warehouse, landings: dict, files: dict,
                       run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The five scheduled loads in order, failures isolated; rows per source.

    ``landings`` maps source name to its landing DataFrame, ``files`` to the
    path it was read from.
    """
    entries = []
    for table in schemas.SCHEDULED_SOURCES:
        if table.mark_column:
            entries.append(ingest_incremental(wh, table, landings[table.name], files[table.name],
                                              run_ts))
        else:
            entries.append(load_snapshot(wh, table, landings[table.name], files[table.name],
                                         run_ts))
    appended = record(wh, entries)
    status = appended.groupBy("source_name").agg(
        F.max(F.col("status") != "success").alias("_failed"))
    counts = reduce(DataFrame.unionByName, [
        wh.read_raw(t).agg(F.count(F.lit(1)).alias("rows_ingested"))
        .select(F.lit(t.name).alias("source_name"), "rows_ingested")
        for t in schemas.SCHEDULED_SOURCES])
    order = F.array_position(F.array(*[F.lit(t.name) for t in schemas.SCHEDULED_SOURCES]),
                             F.col("source_name"))
    return (counts.join(status, "source_name", "left")
            .select("source_name", F.col("rows_ingested").cast("long"),
                    F.when(F.coalesce("_failed", F.lit(False)), "failed").otherwise("success")
                    .alias("status"), order.alias("_o"))
            .orderBy("_o").drop("_o"))


def publish_models(model: ClinicModel, wh: Warehouse) -> dict:
    """Publish staging views and rebuild every analytics table, upstream first.

    Each table is written as a new version and read back, so downstream
    models read the published table instead of recomputing its plan.
    Returns ``{name: (layer, kind, rows)}``.
    """
    built = {}
    for name in model.STAGING_VIEWS:
        model.model(name).createOrReplaceTempView(name)
        built[name] = ("staging", "view", None)
    for name in model.ANALYTICS_TABLES:
        table = wh.analytics(name)
        sort = ["clinic_id", "month_date"] if name == "mart_clinic_monthly_metrics" else None
        rows = table.replace(model.model(name), skip_empty=False, sort_within=sort)
        model.use_published(name, table.read())
        built[name] = ("analytics", "table", rows)
    return built


def build_analytics(model: ClinicModel, wh: Warehouse) -> DataFrame:
    """Publish the model; one row per object with its row count."""
    built = publish_models(model, wh)
    spark = model.spark
    rows = []
    for name, (layer, kind, count) in built.items():
        if count is None:
            count = spark.table(name).count()
        rows.append((name, layer, kind, int(count)))
    return spark.createDataFrame(rows, "name string, layer string, kind string, row_count long")


def published(model: ClinicModel) -> dict:
    return {name: model.model(name) for name in model.STAGING_VIEWS + model.ANALYTICS_TABLES}


def refresh_all(wh: Warehouse, landings: dict, files: dict, as_of, run_ts) -> DataFrame:
    """Load every source, rebuild the models, run the checks; one row per outcome."""
    spark = wh.spark
    ingest = ingest_all_sources(wh, landings, files, run_ts).collect()
    out = [("ingest", r["source_name"], r["rows_ingested"], r["status"] == "success")
           for r in ingest]
    model = WarehouseModel(spark, wh, as_of=as_of, run_ts=run_ts)
    try:
        built = build_analytics(model, wh).collect()
        out += [("build", r["name"], r["row_count"], True) for r in built]
        failing = None
    except Exception:
        out += [("build", name, 0, False)
                for name in ClinicModel.STAGING_VIEWS + ClinicModel.ANALYTICS_TABLES]
        failing = checks.instance_count()
    if failing is None:
        try:
            failing = checks.quality_report(published(model), as_of).where(~F.col("passed")).count()
        except Exception:  # checks that can't run count as failed; the build stands
            failing = checks.instance_count()
    out.append(("test", "all_checks", int(failing), failing == 0))
    return spark.createDataFrame(out, "stage string, item string, rows long, ok boolean")


def clustered_write(fct_appointments: DataFrame, fct_sleep_studies: DataFrame,
                    stg_billing: DataFrame, root: str) -> DataFrame:
    """Write facts ordered by (date, clinic) and billing split by service month.

    Range partitioning on (date, clinic) gives each file a narrow date range,
    so Parquet min/max statistics let a date or clinic filter skip files;
    billing is split into ``service_month=`` folders, so a month filter reads
    one folder.  Returns rows written and distinct months per table.
    """
    spark = fct_appointments.sparkSession
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    specs = [
        ("fct_appointments", fct_appointments, "appointment_date", "appointment_month"),
        ("fct_sleep_studies", fct_sleep_studies, "study_date", "study_month"),
    ]
    results = []
    for name, df, date_col, month_col in specs:
        path = f"{root}/{name}"
        table = VersionedTable(spark, path)
        laid_out = df.repartitionByRange(int(parts), date_col, "clinic_sk")
        rows = table.replace(laid_out, skip_empty=False, sort_within=[date_col, "clinic_sk"])
        months = table.read().where(F.col(month_col).isNotNull()).select(month_col).distinct()
        results.append((name, rows, months.count()))
    billing = stg_billing.withColumn("service_month", F.trunc("service_date", "month"))
    table = VersionedTable(spark, f"{root}/stg_billing")
    # ranges of (month, clinic), so a busy month is written by several tasks
    rows = table.replace(billing.repartitionByRange(int(parts), "service_month", "clinic_id", "billing_id"),
                         skip_empty=False, sort_within=["service_month", "clinic_id"],
                         partition_by=["service_month"])
    months = (table.read().where(F.col("service_month").isNotNull())
              .select("service_month").distinct().count())
    results.append(("stg_billing", rows, months))
    return spark.createDataFrame(results, "table_name string, rows_written long, months long")
