"""Upkeep of the raw tables: small files put together, and patients erased on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus import schemas
from somnus.operators import compaction
from somnus.operators.sinks import batch_folders
from somnus.plans.loads import Warehouse, publish_models
from somnus.plans.model import WarehouseModel


def compact_raw_tables(warehouse: Warehouse, max_rows: int = compaction.MAX_ROWS) -> DataFrame:
    """Put the files of the appended raw tables together; rows and files of each table."""
    figures = [(t.name, *compaction.compact(warehouse.spark, warehouse.raw_path(t.name), t.raw_schema, t.stamp_column, max_rows))
               for t in schemas.INCREMENTAL_SOURCES]
    return warehouse.spark.createDataFrame(figures, "table_name string, row_count long, files_before long, files_after long")


def _erase(warehouse: Warehouse, table: schemas.RawTable) -> tuple:
    """(table, rows before, erased, after); files are written anew only where rows are erased."""
    if not (batch_folders(warehouse.spark, warehouse.raw_path(table.name)) if table.mark_column
            else warehouse.snapshot(table.name).current_path()):
        return table.name, 0, 0, 0  # never loaded
    flagged = warehouse.erased.flagged(warehouse.read_raw(table).withColumn("_file", F.col("_metadata.file_path")), table)
    found = (flagged.groupBy(F.regexp_extract("_file", r"([^/]+)/[^/]+$", 1).alias("folder"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("_erased").alias("erased")).collect())  # one row per load
    rows, erased = sum(r["n"] for r in found), sum(r["erased"] for r in found)
    if erased and table.mark_column:
        touched = {r["folder"] for r in found if r["erased"]}
        path = warehouse.raw_path(table.name)
        folders = batch_folders(warehouse.spark, path)
        at = [i for i, folder in enumerate(folders) if folder.rsplit("/", 1)[1] in touched]
        compaction.rewrite(warehouse.spark, path, table.raw_schema, table.stamp_column, folders[at[0]:at[-1] + 1],
                           keep=lambda rows: warehouse.erased.without(rows, table))
    elif erased:
        warehouse.snapshot(table.name).replace(warehouse.erased.without(warehouse.read_raw(table), table), skip_empty=False)
    return table.name, rows, erased, rows - erased


def erase_patient_data(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the patients whose patient_id is in ``requests`` from the raw and analytics tables.

    Their ids join a list first, so a run that breaks off can be repeated and no
    load brings them back.  Notes and bills without a patient go with their
    appointment.  Readers no longer see the erased rows; the replaced files must
    also be removed by the storage's retention (``sinks.replaced_folders``).
    """
    erased = warehouse.erased
    erased.add(requests.select("patient_id"), "patient")
    appointments = warehouse.read_raw(schemas.APPOINTMENTS)
    erased.add(erased.flagged(appointments, schemas.APPOINTMENTS).where("_erased").select("appointment_id"), "appointment")
    figures = [_erase(warehouse, table) for table in schemas.SCHEDULED_SOURCES]
    if any(row[2] for row in figures):
        publish_models(WarehouseModel(warehouse.spark, warehouse), warehouse)
    return warehouse.spark.createDataFrame(figures, "table_name string, rows_before long, rows_erased long, rows_after long")
