"""The whole clinic model as lazily composed DataFrames over one landing folder.

``ClinicModel`` wires the layers together in lineage order:

    landing -> raw (load rules) -> staging -> dimensions -> facts -> measures -> mart

Each accessor returns a DataFrame plan; nothing runs until an action.  Plans
are memoised per instance so a job that needs several models shares them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from somnus import schemas
from somnus.functions.dates import ts_lit
from somnus.plans import metrics, raw, staging, star
from somnus.session import stored
from somnus.sources.landing import read_ingestion_log, read_source

DEFAULT_AS_OF = "2024-10-01"
DEFAULT_RUN_TS = "2024-10-01 06:00:00"


class ClinicModel:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                 run_ts=DEFAULT_RUN_TS, store_marks: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.run_ts = run_ts
        self.store_marks = store_marks

    # landing ---------------------------------------------------------------
    def landing(self, table: schemas.RawTable, with_delivery: bool = True) -> DataFrame:
        return read_source(self.spark, self.tables_dir, table, with_delivery)

    @cached_property
    def ingestion_log(self) -> DataFrame:
        return read_ingestion_log(self.spark, self.tables_dir)

    # raw ---------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self._build_raw(schemas.BY_NAME[name])
        return self._raw[name]

    @cached_property
    def _raw(self) -> dict:
        return {}

    def _build_raw(self, table: schemas.RawTable) -> DataFrame:
        if table.mark_column:
            landing = self.landing(table)
            marks = raw.load_marks(landing, table)
            # With store_marks the outcome of the load rule, one row per delivery, is
            # stored once in the checkpoint folder, so plans that read a raw table
            # several times scan only the columns they need and don't replay the
            # deliveries again; a plan that reads it once is cheaper without the write.
            if self.store_marks:
                marks = stored(marks, f"marks-{table.name}")
            return raw.raw_from_replay(raw.with_marks(landing, table, marks), table)
        return raw.raw_snapshot(self.landing(table), table, self.run_ts)

    # staging -----------------------------------------------------------------
    @cached_property
    def stg_patients(self) -> DataFrame:
        return staging.stg_patients(self.raw("patients"))

    @cached_property
    def stg_appointments(self) -> DataFrame:
        return staging.stg_appointments(self.raw("appointments"))

    @cached_property
    def stg_sleep_studies(self) -> DataFrame:
        return staging.stg_sleep_studies(self.raw("sleep_studies"))

    @cached_property
    def stg_clinician_notes(self) -> DataFrame:
        return staging.stg_clinician_notes(self.raw("clinician_notes"))

    @cached_property
    def stg_billing(self) -> DataFrame:
        return staging.stg_billing(self.raw("billing"))

    # star ----------------------------------------------------------------------
    @cached_property
    def dim_clinics(self) -> DataFrame:
        return star.dim_clinics(self.raw("clinics"), self.run_ts)

    @cached_property
    def dim_clinicians(self) -> DataFrame:
        return star.dim_clinicians(self.raw("clinicians"), self.dim_clinics, self.run_ts)

    @cached_property
    def dim_patients(self) -> DataFrame:
        return star.dim_patients(self.stg_patients, self.dim_clinics, self.as_of, self.run_ts)

    @cached_property
    def fct_appointments(self) -> DataFrame:
        return star.fct_appointments(self.stg_appointments, self.dim_patients, self.dim_clinics,
                                     self.dim_clinicians, self.run_ts)

    @cached_property
    def fct_sleep_studies(self) -> DataFrame:
        return star.fct_sleep_studies(self.stg_sleep_studies, self.dim_patients, self.dim_clinics,
                                      self.dim_clinicians, self.run_ts)

    # measures and mart -----------------------------------------------------------
    @cached_property
    def monthly_appointment_counts(self) -> DataFrame:
        return metrics.monthly_appointment_counts(self.fct_appointments)

    @cached_property
    def monthly_study_counts(self) -> DataFrame:
        return metrics.monthly_study_counts(self.fct_sleep_studies)

    @cached_property
    def monthly_billing_totals(self) -> DataFrame:
        return metrics.monthly_billing_totals(self.stg_billing, self.dim_clinics)

    @cached_property
    def mart_clinic_monthly_metrics(self) -> DataFrame:
        return metrics.mart_clinic_monthly_metrics(
            self.monthly_appointment_counts, self.monthly_study_counts,
            self.monthly_billing_totals, self.dim_clinics, self.run_ts)

    STAGING_VIEWS = ("stg_patients", "stg_appointments", "stg_sleep_studies",
                     "stg_clinician_notes", "stg_billing")
    ANALYTICS_TABLES = ("dim_clinics", "dim_clinicians", "dim_patients", "fct_appointments",
                        "fct_sleep_studies", "mart_clinic_monthly_metrics")

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use_published(self, name: str, df: DataFrame) -> None:
        """Let downstream models read ``name`` from its published table."""
        self.__dict__[name] = df


class WarehouseModel(ClinicModel):
    """The same model over raw tables already loaded into a warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse, as_of=DEFAULT_AS_OF,
                 run_ts=DEFAULT_RUN_TS):
        super().__init__(spark, tables_dir=None, as_of=as_of, run_ts=run_ts,
                         store_marks=False)
        self.warehouse = warehouse

    def _build_raw(self, table: schemas.RawTable) -> DataFrame:
        return self.warehouse.read_raw(table)


class PastModel(ClinicModel):
    """The model as it stood at a time: without the rows of appended sources that were loaded later."""

    def __init__(self, spark: SparkSession, tables_dir: str, loaded_before, as_of=DEFAULT_AS_OF,
                 run_ts=DEFAULT_RUN_TS):
        super().__init__(spark, tables_dir, as_of=as_of, run_ts=run_ts)
        self.loaded_before = loaded_before

    def _build_raw(self, table: schemas.RawTable) -> DataFrame:
        rows = super()._build_raw(table)
        return rows.where(rows[table.stamp_column] < ts_lit(self.loaded_before)) if table.mark_column else rows
