"""One row per key over all batches of a stream: the first that arrives.

Each batch is reduced to its earliest row per key and written to a folder of its
own.  A second stream reads the folders and drops the keys it has seen, which
Spark keeps in its checkpointed state store, so a batch costs what it holds and
not what came before.  A batch that is sent again after a failure holds only
keys that are known by then, or is emitted for the first time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


class FirstArrivals:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, arrival: str,
                 state_partitions: int | None = None):
        """``state_partitions`` (default: the cluster's parallelism) is fixed by the first batch."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.arrival = arrival
        self.state_partitions = state_partitions or spark.sparkContext.defaultParallelism

    def add(self, rows: DataFrame) -> None:
        """Emit the rows of one batch whose key is new; call it for one batch at a time."""
        others = [c for c in self.schema.names if c not in (self.key, self.arrival)]
        first = rows.groupBy(self.key).agg(F.min(F.struct(self.arrival, *others)).alias("first"))
        (first.select(self.key, "first.*").select(*self.schema.names)
         .write.parquet(f"{self.root}/arrived/batch-{uuid.uuid4().hex}"))
        new = self.spark.readStream.schema(self.schema).parquet(f"{self.root}/arrived/*").dropDuplicates([self.key])
        writer = (new.writeStream.format("parquet").option("path", f"{self.root}/first")
                  .option("checkpointLocation", f"{self.root}/seen").trigger(availableNow=True))
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.state_partitions))
        try:
            query = writer.start()  # the query keeps its own copy of the settings
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)
        query.awaitTermination()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/first")
