"""Table sinks: plain appends, atomic full replacement and the audit log.

Tables are Parquet folders addressed by path.

* ``append_rows`` appends without de-duplication: each batch lands in its own
  new sub-folder of the table, whose row count is read from the Parquet
  footers (no data is read again); an empty batch writes nothing.  A batch with
  an id is appended once, however often it is sent.
* A rewrite (``operators.compaction``) puts the rows of neighbouring batches into
  a folder of its own, which takes their place for readers once it is verified.
* ``VersionedTable`` replaces a table atomically: every snapshot is written
  to a fresh version folder and becomes current only when Spark's commit has
  completed (``_SUCCESS`` present).  Readers always see a whole version; a
  failed or empty load leaves the previous version current.  Old versions
  are kept for readers still using them (retention is left to operations).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _batch_folder() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"batch-{stamp}-{uuid.uuid4().hex[:8]}"


def written_rows(spark: SparkSession, path: str) -> int:
    """Rows of a freshly written Parquet folder, from the file footers."""
    return spark.read.parquet(path).count()


def append_rows(df: DataFrame, path: str, batch_id: str | None = None) -> int:
    """Append ``df`` to the Parquet table at ``path``; returns the rows appended.

    With a ``batch_id``, a batch that is in the table already isn't appended again.
    """
    if batch_id and any(name.endswith(f"-{batch_id}") for name in _committed(df.sparkSession, path)):
        return 0
    if df.isEmpty():
        return 0
    folder = _batch_folder()
    target = f"{path.rstrip('/')}/{folder}-{batch_id}" if batch_id else f"{path.rstrip('/')}/{folder}"
    df.write.mode("errorifexists").parquet(target)
    return written_rows(df.sparkSession, target)


REWRITE, VERIFIED = "rewrite-", "_VERIFIED"


def _committed(spark: SparkSession, path: str) -> dict:
    """{folder: (first, last, written)} of every batch and verified rewrite, as times of writing."""
    fs, hpath = _fs(spark, path)
    found = {}
    for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
        name = status.getPath().getName()
        marker = {"batch": "/_SUCCESS", "rewrite": f"/{VERIFIED}"}.get(name.split("-")[0])
        if marker and fs.exists(status.getPath().suffix(marker)):
            times = name.split("-")[1:4]
            found[name] = tuple(times) if name.startswith(REWRITE) else (times[0],) * 3
    return found


def batch_folders(spark: SparkSession, path: str) -> list:
    """Committed folders with the rows of an appended table, oldest first; without those a rewrite replaces."""
    found = _committed(spark, path)
    rewrites = [span for name, span in found.items() if name.startswith(REWRITE)]
    replaced = {name for name, (first, last, written) in found.items()
                if any(f <= first and last <= l and w > written for f, l, w in rewrites)}
    return [f"{path.rstrip('/')}/{name}" for name in sorted(set(found) - replaced, key=lambda n: (found[n], n))]


def replaced_folders(spark: SparkSession, path: str) -> list:
    """Folders that no reader needs any more, for the storage's retention to remove."""
    current = set(batch_folders(spark, path))
    return sorted({f"{path.rstrip('/')}/{name}" for name in _committed(spark, path)} - current)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the committed batches of an appended table; what a crashed append left is ignored."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*batch_folders(spark, path))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if batch_folders(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


class VersionedTable:
    """A table replaced in full by publishing whole versions."""

    PREFIX = "version="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed_versions(self) -> list:
        fs, hpath = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        names = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith(self.PREFIX) and fs.exists(
                    status.getPath().suffix("/_SUCCESS")):
                names.append(name)
        return sorted(names)

    def current_path(self) -> str | None:
        versions = self.committed_versions()
        return f"{self.path}/{versions[-1]}" if versions else None

    def read(self, schema=None) -> DataFrame:
        current = self.current_path()
        if current is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version of {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(current)

    def replace(self, df: DataFrame, skip_empty: bool = True, sort_within=None,
                partition_by=None) -> int:
        """Publish ``df`` as the new current version; returns its row count.

        An empty snapshot is not published when ``skip_empty`` (the previous
        version stays current).  Any failure while writing leaves the
        previous version current, because the new folder never gets its
        commit marker.
        """
        if skip_empty and df.isEmpty():
            return 0
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        target = f"{self.path}/{self.PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return written_rows(self.spark, target)
