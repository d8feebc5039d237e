"""A keyed table of which a batch rewrites only the part it touches.

Keys are dealt to a fixed number of buckets by hash.  A merge reads the buckets
of its batch and writes them anew as one version folder with a sub-folder for
each bucket; the others stay where they are.  The current state of a bucket is
its newest committed version, so readers never see half a merge and a merge that
fails changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from somnus.operators.sinks import VersionedTable, _fs

BUCKET = "_bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64):
        """``buckets`` must stay the same over the table's life; more of them make smaller rewrites."""
        self.spark, self.schema, self.key, self.buckets = spark, schema, key, buckets
        self._versions = VersionedTable(spark, path)

    def folders(self) -> dict:
        """{bucket: the folder with its current rows}."""
        found = {}
        for version in self._versions.committed_versions():
            fs, path = _fs(self.spark, f"{self._versions.path}/{version}")
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if name.startswith(f"{BUCKET}="):
                    found[int(name.split("=")[1])] = f"{self._versions.path}/{version}/{name}"
        return found

    def read(self, schema: StructType | None = None, buckets: list | None = None) -> DataFrame:
        """The current rows, of all buckets or some; ``schema`` may name fewer columns."""
        schema = schema or self.schema
        paths = [folder for bucket, folder in self.folders().items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list:
        """Replace the batch's buckets by ``combine(current rows, batch)``; returns their numbers."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in batch.select(bucket).distinct().collect())  # ``buckets`` at most
        if touched:
            rows = combine(self.read(buckets=touched), batch).select(*self.schema.names, bucket.alias(BUCKET))
            self._versions.replace(rows.repartition(BUCKET), skip_empty=False, partition_by=[BUCKET])
        return touched
