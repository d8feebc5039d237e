"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from somnus.llm import (clustering, decontamination, hyperminhash, license_rules, packing, quality, repeats, sharding,
                        simhash, token_alignment, token_counts, token_files, toxicity)
from somnus.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License and rights notices of every document."""
    return license_rules.scan(_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards whose row counts differ by one at most."""
    placed = sharding.shuffle_to_shards(_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as addressable token ids, and describe each as read back from the files."""
    files = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training windows of 2048 tokens; one row for each piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1, keep=["doc_id"])
    return pieces.select("doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals by source, language and tokenizer version, built from batches of changes.

    Some documents arrive before they are counted and are revised later, some
    are taken back and added again, and the last batch is delivered twice.
    """
    stored = f"{run_folder(spark, 'token-counts')}/counts"  # each text is tokenized once
    token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                              "byte_bpe_50k").write.parquet(stored)
    counts = spark.read.parquet(stored)
    group = F.pmod(F.xxhash64("tokens"), F.lit(4))
    late, returned = counts.where(group == 0), counts.where(group == 1)
    totals = token_counts.TokenTotals(spark, run_folder(spark, "token-totals"))
    totals.commit("arrived", token_counts.inserts(counts.withColumn("tokens", F.when(group != 0, F.col("tokens")).otherwise(0))))
    totals.commit("changed", token_counts.revisions(late.withColumn("previous_tokens", F.lit(0))).unionByName(
        token_counts.deletes(returned)))
    for _ in range(2):
        totals.commit("returned", token_counts.inserts(returned))
    return totals.totals()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, exact, edited or paraphrased."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no label of the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 400 bytes that occur more than once."""
    cut = repeats.cut_repeats(_table(spark, folder, "documents"), length=400, keep=["doc_id"])
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return hyperminhash.near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how common its links between their tokens are."""
    return token_alignment.align_tokenizers(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"),
        digest=True).withColumnRenamed("groups", "groups_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight exact k-means clusters of all embeddings with 64 usable components."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"), clusters=8, rounds=10, width=64, seed=3)
