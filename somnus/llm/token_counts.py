"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change is an insert, a delete or a revised count of one document.  Each batch
of changes is reduced to signed sums and stored under its batch id; the totals
are the sum over batches, so nothing is ever counted again.  A batch is stored
by one atomic commit: sending it again, whole or after a crash, changes nothing.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from somnus.llm.tokens import encoded_batches, read_definition
from somnus.session import ship_package

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, tokenizer: str, text: str = "text") -> DataFrame:
    """(source, lang, tokenizer, tokens) of every document; a null text has no tokens."""
    ship_package(docs.sparkSession)
    definition = read_definition(tokenizer_file)

    def work(batches):
        for rows, _, stops in encoded_batches(batches, definition):
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(np.diff(stops))],
                                             names=["source", "lang", "tokens"])

    counted = (docs.select(docs["source"].cast("string"), docs["lang"].cast("string"), docs[text].cast("string"))
               .mapInArrow(work, "source string, lang string, tokens long"))
    return counted.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return _changes(counts, F.lit(1), F.col("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take documents away, by the counts they were inserted or last revised with."""
    return _changes(counts, F.lit(-1), -F.col("tokens"))


def revisions(counts: DataFrame, previous: str = "previous_tokens") -> DataFrame:
    """Changes of documents whose ``tokens`` replace ``previous``."""
    return _changes(counts, F.lit(0), F.col("tokens") - F.coalesce(F.col(previous), F.lit(0)))


def _changes(counts, documents, tokens):
    return counts.select(*KEYS, documents.cast("long").alias("documents"),
                         F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))


class TokenTotals:
    """The totals stored under ``folder``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def _stored(self, batch_id: str = "*") -> dict[str, str]:
        """Folder of every stored batch: the first of its complete attempts."""
        found = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/batch={batch_id}/attempt=*/_SUCCESS")
        system = found.getFileSystem(self._spark._jsc.hadoopConfiguration())
        attempts = sorted(status.getPath().getParent().toString() for status in system.globStatus(found) or [])
        return {path.rsplit("/", 2)[1]: path for path in reversed(attempts)}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Store a batch of changes; False, without any work, if it is stored already.

        Sums are built before the shuffle, so a source with a third of all
        documents sends one row for each task.  An attempt counts once its
        commit is complete; what a crashed one left behind is never read.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(f"a batch id has letters, digits, '.', '_' and '-' only: {batch_id!r}")
        if self._stored(batch_id):
            return False
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{self._folder}/batch={batch_id}/attempt={uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens); keys without documents are left out."""
        stored = list(self._stored().values())
        deltas = (self._spark.read.schema(_DELTAS).parquet(*stored) if stored
                  else self._spark.createDataFrame([], _DELTAS))
        return (deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where((F.col("documents") != 0) | (F.col("tokens") != 0)))
