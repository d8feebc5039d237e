"""Reports over the ingestion audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from somnus.functions.dates import month_start
from somnus.functions.rates import half_up_ratio


def load_summary(log: DataFrame) -> DataFrame:
    """Per run (rows sharing ingested_at): one row per source plus a total row."""
    failed = F.coalesce(F.col("status") != "success", F.lit(True))
    out = (log.rollup("ingested_at", "source_name")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.sum(F.coalesce("rows_ingested", F.lit(0))).cast("long").alias("rows_ingested"),
                F.count_if(failed).alias("failed_attempts"),
                F.grouping("ingested_at").alias("_gr")))
    return (out.where(F.col("_gr") == 0)
            .select(F.col("ingested_at").alias("run_at"), "source_name", "attempts",
                    "rows_ingested", "failed_attempts",
                    (F.col("failed_attempts") == 0).alias("all_succeeded")))


def ingestion_failure_report(log: DataFrame) -> DataFrame:
    """Failures per source and month, the most frequent error and the longest streak."""
    failed = F.coalesce(F.col("status") != "success", F.lit(True))
    base = log.withColumn("month_date", month_start("ingested_at")).withColumn("_failed", failed)
    keys = ["source_name", "month_date"]

    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"),
                                     F.count_if("_failed").alias("failures"))

    first_line = F.substring_index(F.col("error_message"), "\n", 1)
    errors = (base.where(F.col("_failed") & F.col("error_message").isNotNull())
              .groupBy(*keys, first_line.alias("line")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("neg"), "line")).alias("t"))
              .select(*keys, F.col("t.line").alias("top_error")))

    # gaps and islands: consecutive failures by log_id share (rank - rank among failures)
    w_all = Window.partitionBy(*keys).orderBy("log_id")
    w_fail = Window.partitionBy(*keys, "_failed").orderBy("log_id")
    islands = (base.withColumn("_island", F.row_number().over(w_all) - F.row_number().over(w_fail))
               .where("_failed").groupBy(*keys, "_island").agg(F.count(F.lit(1)).alias("len"))
               .groupBy(*keys).agg(F.max("len").alias("longest_streak")))

    return (counts.join(errors, keys, "left").join(islands, keys, "left")
            .select(*keys, "attempts", "failures",
                    half_up_ratio("failures", "attempts").alias("failure_rate"), "top_error",
                    F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak")))
