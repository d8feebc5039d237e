"""Merging a new snapshot into a raw table by key, with a list of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus import schemas
from somnus.operators.conform import row_violates
from somnus.plans.loads import Warehouse, _describe, _entry, record
from somnus.plans.raw import DEFAULT_RUN_TS, raw_snapshot
from somnus.session import stored


def latest_rows(rows: DataFrame, key: str, version: str) -> DataFrame:
    """(key, row, copies): the row with the latest ``version`` of every key, null being the earliest."""
    others = [c for c in rows.columns if c not in (key, version)]
    return (rows.groupBy(key).agg(F.max(F.struct(version, *others)).alias("row"), F.count(F.lit(1)).alias("copies")))


def merge_snapshot(warehouse: Warehouse, table: schemas.RawTable, snapshot: DataFrame, file_name: str,
                   version: str = "created_at", run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Make a snapshot table equal to ``snapshot`` and return (key, action, old, new) of every key touched.

    Rows that stay as they were keep their load time.  An empty snapshot, and
    one that breaks a rule of the table, changes nothing.  Every attempt is
    audited with the rows it inserted or updated.  The table's first not-null
    column is its key.
    """
    spark, key, stamp = warehouse.spark, table.not_null[0], table.stamp_column
    try:
        if snapshot.where(row_violates(table, snapshot.columns)).limit(1).count():
            raise ValueError(f"{table.name} snapshot breaks a not-null or length rule; the previous table is kept")
        merged = stored(_merged(warehouse.read_raw(table), raw_snapshot(snapshot, table, run_ts), key, version, stamp),
                        f"merged-{table.name}")
        if snapshot.isEmpty():
            merged = merged.where("false")
        found = merged.agg(F.count_if(F.col("action").isin("insert", "update")), F.count_if("rewrite")).first()
        if found[1]:
            kept = merged.where("new is not null").select(key, F.when(F.col("action").isNull(), F.col("old"))
                                                          .otherwise(F.col("new")).alias("row")).select(key, "row.*")
            warehouse.snapshot(table.name).replace(kept.select(*[n for n, _ in table.stored_columns], stamp))
        record(warehouse, [_entry(spark, table.name, file_name, found[0], run_ts, "success")])
        return merged.where("action is not null").select(key, "action", "old", "new")
    except Exception as exc:
        record(warehouse, [_entry(spark, table.name, file_name, 0, run_ts, "failed", _describe(exc))])
        raise


def _merged(old: DataFrame, new: DataFrame, key: str, version: str, stamp: str) -> DataFrame:
    """Both rows of every key, and whether the table has to be written anew for it."""
    before = latest_rows(old, key, version).withColumnsRenamed({"row": "old", "copies": "old_copies"})
    after = latest_rows(new, key, version).select(key, F.col("row").alias("new"))
    same = F.col("old").dropFields(stamp).eqNullSafe(F.col("new").dropFields(stamp))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~same, "update")
    return (before.join(after, key, "full").withColumn("action", action)
            .withColumn("rewrite", F.col("action").isNotNull() | (F.col("old_copies") > 1)))


def merge_billing_snapshot(warehouse: Warehouse, snapshot: DataFrame, file_name: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Merge a billing workbook; amounts and statuses before and after of every line added, corrected or withdrawn."""
    changes = merge_snapshot(warehouse, schemas.BILLING, snapshot, file_name, run_ts=run_ts)
    return changes.select("billing_id", "action", F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount"),
                          F.col("old.billing_status").alias("old_status"), F.col("new.billing_status").alias("new_status"))
