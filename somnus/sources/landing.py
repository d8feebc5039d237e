"""Landing tables stored as Parquet, one folder or file per table.

A landing folder holds ``<name>.parquet`` for each source.  Columns are
selected by name and cast to the declared types, so a reader never depends on
the physical column order and Catalyst prunes every unused column at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from somnus import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table as stored."""
    return spark.read.parquet(table_path(root, name))


def read_source(spark: SparkSession, root: str, table: schemas.RawTable,
                with_delivery: bool = True) -> DataFrame:
    """Read a source's landing rows with its declared column types.

    Incremental sources keep their delivery time (``received_at``) unless
    ``with_delivery`` is false.
    """
    df = read_table(spark, root, table.name)
    cols = [F.col(n).cast(t).alias(n) for n, t in table.columns]
    if with_delivery and table.mark_column and schemas.DELIVERY_COLUMN in df.columns:
        cols.append(F.col(schemas.DELIVERY_COLUMN).cast("timestamp_ntz")
                    .alias(schemas.DELIVERY_COLUMN))
    return df.select(*cols)


def read_ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "ingestion_log")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.INGESTION_LOG_SCHEMA.fields])


def register_views(spark: SparkSession, root: str, names=None) -> list:
    """Register landing tables as temporary views named after the tables."""
    names = names or [t.name for t in schemas.ALL_SOURCES] + ["ingestion_log"]
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
