"""Rewriting the small files of an appended table into few large ones.

Rows are put in the order of their load time and cut into files of nearly equal
size.  The cuts come from counts of small blocks of rows, not from a sample, so
the limits on file sizes hold exactly, also where one load time has very many
rows.  The new folder replaces the old ones for readers by a single marker, written
after the rows were compared; a run that breaks off before it changes nothing.
Replaced folders stay for running readers (``sinks.replaced_folders`` lists them).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from somnus.operators.sinks import REWRITE, VERIFIED, _committed, _fs, batch_folders
from somnus.session import stored

MAX_ROWS = 500_000
BLOCKS_PER_FILE = 20


def file_count(rows: int, max_rows: int) -> int:
    """Files for ``rows``, so that each has room for one block more than its share."""
    return 1 if rows <= max_rows else ceil(rows / (max_rows - max_rows // BLOCKS_PER_FILE))


def _full(rows: int, max_rows: int) -> bool:
    """Whether files of ``rows`` in all are at least half full, even one block short of their share."""
    files = file_count(rows, max_rows)
    return rows / files - (max_rows // BLOCKS_PER_FILE if files > 1 else 0) >= max_rows / 2


def row_digest(rows: DataFrame) -> tuple:
    """Number of rows and two sums of their hashes: equal for equal rows in any order, repeats included."""
    parts = [part for c in rows.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    total = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    return tuple(rows.agg(F.count(F.lit(1)), total(*parts), total(F.lit(1), *reversed(parts))).first())


def _in_files(placed: DataFrame, stamp: str, max_rows: int) -> DataFrame:
    """Rows with their old place (``_file``, ``_block``) in one partition for each new file, ordered by ``stamp``."""
    block = ["_at", "_file", "_block"]
    placed = placed.withColumn("_at", F.coalesce(stamp, F.lit("0001-01-01").cast("timestamp_ntz")))
    blocks = stored(placed.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).withColumn("_day", F.to_date("_at")), "blocks")
    # rows before a block: those of earlier days, from one row per day, and those earlier on its day
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = blocks.groupBy("_day").agg(F.sum("n").alias("n")).select("_day", before(Window.orderBy("_day")).alias("earlier"))
    total = blocks.agg(F.sum("n")).first()[0] or 0
    files = file_count(total, max_rows)
    starts = blocks.join(days, "_day").select(
        *block, (F.col("earlier") + before(Window.partitionBy("_day").orderBy(*block))).alias("start"))
    target = F.least(F.floor(F.col("start") * files / max(total, 1)), F.lit(files - 1)).cast("int")
    return (placed.join(starts.withColumn("_target", target), block).repartitionById(files, "_target")
            .sortWithinPartitions("_at"))


def rewrite(spark: SparkSession, path: str, schema: StructType, stamp: str, folders: list, max_rows: int = MAX_ROWS,
            keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Put the rows of neighbouring ``folders`` that ``keep`` leaves into new files, in place of the old ones."""
    kept = spark.read.schema(schema).parquet(*folders).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.expr(f"_metadata.row_index div {max(1, max_rows // BLOCKS_PER_FILE)}").alias("_block"))
    if keep:
        kept = stored(keep(kept), "kept")  # counted, placed and compared below, but chosen once
    spans = [_committed(spark, path)[folder.rsplit("/", 1)[1]] for folder in folders]
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    # the end of a name tells what its batches hold, see ``Warehouse.current_mark``
    ending = "-repair" if any(folder.endswith("-repair") for folder in folders) else ""
    target = f"{path.rstrip('/')}/{REWRITE}{min(s[0] for s in spans)}-{max(s[1] for s in spans)}-{now}-{uuid4().hex[:8]}{ending}"
    _in_files(kept, stamp, max_rows).select(*schema.names).write.parquet(target)
    if row_digest(kept.select(*schema.names)) != row_digest(spark.read.schema(schema).parquet(target)):
        raise RuntimeError(f"rows of {target} differ from those it should replace; the old files stay in use")
    fs, marker = _fs(spark, f"{target}/{VERIFIED}")
    fs.create(marker, False).close()


def files_with_rows(spark: SparkSession, path: str, schema: StructType, stamp: str) -> DataFrame:
    """Each file of the table with its rows and its range of load times."""
    return (spark.read.schema(schema).parquet(*batch_folders(spark, path))
            .select(F.col("_metadata.file_path").alias("file"), stamp).groupBy("file")
            .agg(F.count(F.lit(1)).alias("n"), F.min(stamp).alias("low"), F.max(stamp).alias("high")))


def compact(spark: SparkSession, path: str, schema: StructType, stamp: str, max_rows: int = MAX_ROWS) -> tuple:
    """(rows, files before, files after) of an appended table whose small files were put together.

    No file holds over ``max_rows`` rows and one at most under half of that.
    Earlier rewrites with full files stay, unless later batches reach back into
    their time; a run with nothing new rewrites nothing.
    """
    folders = batch_folders(spark, path)
    if not folders:
        return 0, 0, 0
    by_folder = lambda files: {r["folder"]: r for r in files.groupBy(
        F.regexp_extract("file", r"([^/]+)/[^/]+$", 1).alias("folder")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"), F.min("low").alias("low"), F.max("high").alias("high")).collect()}
    before = by_folder(files_with_rows(spark, path, schema, stamp))  # one row per load at most
    parts = [before.get(folder.rsplit("/", 1)[1]) for folder in folders]
    first = 0
    for folder, part in zip(folders, parts):
        later = [p["low"] for p in parts[first + 1:] if p]
        if not (f"/{REWRITE}" in folder and part and _full(part["n"], max_rows) and all(low and part["high"] <= low for low in later)):
            break
        first += 1
    old = folders[first:]
    if len(old) > 1 or old and f"/{REWRITE}" not in old[0]:
        rewrite(spark, path, schema, stamp, old, max_rows)
        after = by_folder(files_with_rows(spark, path, schema, stamp))
    else:
        after = before
    count = lambda found, name: sum(r[name] for r in found.values())
    return count(after, "n"), count(before, "files"), count(after, "files")
