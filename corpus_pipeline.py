"""From raw documents to packed training windows, in five stages.

Each stage takes what the one before it kept and leaves the columns of
``documents``; the last one returns the packed pieces.  ``run`` stores every
stage as Parquet in the shared folder of ``spark.checkpoint.dir``, so a lost
executor never sends the work back past the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from somnus.llm import decontamination, packing, quality, repeats, simhash
from somnus.session import run_folder

SHINGLE_WORDS, MAX_BITS = 4, 4
REPEAT_BYTES = 200  # nearly every passage of over 50 words is longer
WINDOW_TOKENS = 2048


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, SHINGLE_WORDS, MAX_BITS)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long byte strings that occur more than once; a document of nothing else goes.

    A character that is cut in two goes as a whole, and ``n_chars`` counts what is left.
    """
    cut = repeats.cut_repeats(docs, REPEAT_BYTES).where("n_removed = 0 or n_removed < n_bytes")
    columns = {"text": F.coalesce("changed_text", "doc.text"),
               "n_chars": F.coalesce(F.length("changed_text").cast("long"), "doc.n_chars")}
    return cut.select(*[columns.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training windows."""
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1,
                          window=WINDOW_TOKENS, keep=["doc_id"])
    return pieces.select("doc.doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


STAGES = [("quality rules", good_documents), ("near duplicates", one_of_each), ("repeated strings", without_repeats),
          ("benchmark decontamination", without_benchmark), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
