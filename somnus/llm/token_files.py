"""A corpus as token ids in directly addressable files.

Ids are cut into chunks of eight bits.  Level 0 holds the low chunk of every id;
a bitmap marks the ids that go on, and the next level holds the next chunk of
those only.  A rank directory over each bitmap tells where an id's next chunk
lies, so any token is read without decoding its neighbours, while frequent
(small) ids take one byte.

The files are a Parquet table of segments in ascending document order, written
by Spark's own committer: a lost task leaves nothing behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from somnus.llm.tokens import encoded_batches, read_definition
from somnus.session import ship_package

CHUNK_BITS = 8
BLOCK = 256  # bits of a bitmap for each entry of its rank directory
SEGMENT_TOKENS = 1 << 20
SEGMENT_SCHEMA = ("part int, before long, n_tokens long, doc_ids binary, known_ids binary, doc_stops binary, "
                  "levels array<struct<codes: binary, more: binary, ranks: binary>>")


class AddressableCodes:
    """Ids in chunk levels with continuation bitmaps and rank directories."""

    def __init__(self, levels: list[tuple[bytes, bytes, bytes]]):
        self.levels = levels
        self._read = [(np.frombuffer(codes, np.uint8), np.frombuffer(more, "<u8"), np.frombuffer(ranks, "<u4"))
                      for codes, more, ranks in levels]

    @classmethod
    def of(cls, ids: np.ndarray) -> AddressableCodes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest >> CHUNK_BITS > 0
            bits = np.zeros(-(-max(len(rest), 1) // BLOCK) * BLOCK, bool)
            bits[:len(rest)] = more
            counts = bits.reshape(-1, BLOCK).sum(axis=1)
            ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")
            levels.append(((rest & 0xFF).astype(np.uint8).tobytes(),
                           np.packbits(bits, bitorder="little").tobytes(), ranks.tobytes()))
            rest = rest[more] >> CHUNK_BITS
        return cls(levels)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many ids before position ``at`` go on to the next level."""
        _, more, ranks = self._read[level]
        word, per_block = at // 64, BLOCK // 64
        block = np.minimum(at // BLOCK, len(ranks) - 1)
        found = ranks[block].astype(np.int64)
        for k in range(per_block + 1):  # whole words of the block before the position, then part of one
            i = block * per_block + k
            whole = i < word
            found += np.where(whole, np.bitwise_count(more[np.minimum(i, len(more) - 1)]), 0)
        part = more[np.minimum(word, len(more) - 1)] & ((np.uint64(1) << (at % 64).astype(np.uint64)) - np.uint64(1))
        return found + np.bitwise_count(part)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The ids at any positions."""
        at = np.asarray(at, np.int64)
        ids, left = np.zeros(len(at), np.uint32), np.arange(len(at))
        for level, (codes, more, _) in enumerate(self._read):
            ids[left] |= codes[at].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            on = more[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1) > 0
            if not on.any():
                break
            left, at = left[on], self._rank(level, at[on])
        return ids

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``: one contiguous piece of each level."""
        ids, left = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level, (codes, more, _) in enumerate(self._read):
            if stop <= start:
                break
            ids[left] |= codes[start:stop].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            bits = np.unpackbits(more[start // 64:-(-stop // 64)].view(np.uint8), bitorder="little")
            left = left[bits[start % 64:start % 64 + stop - start].astype(bool)]
            start = int(self._rank(level, np.array([start]))[0])
            stop = start + len(left)
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending document order.

    ``folder`` must not exist.  A null text is empty and holds the end id only;
    rows with a null id come first, and repeated rows are written as often as
    they occur.  The corpus is dealt to tasks by ranges of the id, so each task
    writes one stretch of the global order.
    """
    ship_package(docs.sparkSession)
    definition = read_definition(tokenizer_file)

    def write(batches):
        part, before, keys, sizes, tokens, count = TaskContext.get().partitionId(), 0, [], [], [], 0

        def close():
            ids, stops = pa.concat_arrays(keys), np.cumsum(np.concatenate(sizes))
            codes = AddressableCodes.of(np.concatenate(tokens))
            row = {"part": part, "before": before, "n_tokens": int(stops[-1]),
                   "doc_ids": pc.fill_null(ids, 0).to_numpy().astype("<i8").tobytes(),
                   "known_ids": ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
                   "doc_stops": stops.astype("<i8").tobytes(),
                   "levels": [dict(zip(("codes", "more", "ranks"), level)) for level in codes.levels]}
            return pa.RecordBatch.from_pylist([row], schema=segment_type)

        for rows, ids, stops in encoded_batches(batches, definition, end_id=end_id):
            keys.append(rows.column(0))
            sizes.append(np.diff(stops))
            tokens.append(ids)
            count += len(ids)
            if count >= SEGMENT_TOKENS:
                yield close()
                before, keys, sizes, tokens, count = before + count, [], [], [], 0
        if keys:
            yield close()

    segment_type = pa.schema([
        ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.binary()),
        ("known_ids", pa.binary()), ("doc_stops", pa.binary()),
        ("levels", pa.list_(pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])))])
    (docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(write, SEGMENT_SCHEMA).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, from the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    ship_package(spark)
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    # one row for each task that wrote files: few enough for one window, and to broadcast
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                codes = AddressableCodes([(x["codes"], x["more"], x["ranks"]) for x in row["levels"]])
                keys = np.frombuffer(row["doc_ids"], "<i8")
                known = np.frombuffer(row["known_ids"], bool)
                stops = np.frombuffer(row["doc_stops"], "<i8")
                begins = np.concatenate([[0], stops[:-1]])
                for a in range(0, len(keys), 1000):
                    some = slice(a, a + 1000)
                    first = int(begins[a])
                    found = codes.slice(first, int(stops[some][-1])).astype("<u4")
                    ids = [found[b - first:e - first].tobytes() for b, e in zip(begins[some], stops[some])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[some], mask=~known[some]), pa.array(begins[some] + row["start"]),
                         pa.array(stops[some] - begins[some]), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(F.broadcast(parts), "part")
            .select((F.col("first") + F.col("before")).alias("start"), "doc_ids", "known_ids", "doc_stops", "levels")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
