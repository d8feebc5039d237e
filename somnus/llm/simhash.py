"""Near duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints within the radius agree on at least k of ``radius`` + k bands of
bits, so every pair to link meets in the bucket of k bands.  k grows with the
number of fingerprints: more bands agree on more bits, which keeps buckets small.

Buckets are compared bit-sliced: the fingerprints stand as 64 bit planes, and one
pass over the planes updates the distances of 64 pairs per machine word in
carry-save counters.  A word is abandoned once all its pairs are beyond the
radius.  Pairs that are linked already aren't compared again, so a bucket yields
fewer links than it has fingerprints.  Very large buckets are cut into tiles that
meet two by two in tasks of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from somnus.llm.text import text_slices
from somnus.operators.graph import linked_components
from somnus.session import checkpoint_root, ship_package

TILE = 4096          # fingerprints of a bucket that one task compares with each other
BUCKET = 512         # evenly spread fingerprints that share a key, at most
ROWS_AT_ONCE = 1 << 18
_FULL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit majority of the hashes of all word shingles, repeats included.

    Words are separated by ASCII white space, A-Z count as a-z, and shingles are
    hashed with XXH64 (seed 42).  A text with fewer words has one shingle of all
    of them; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    ends = stops[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), ends.tolist())),
                         np.uint64, last)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, print) of every document; a null text has no words."""
    ship_package(docs.sparkSession)
    shaped = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"), docs[text].cast("string"))

    def work(batches):
        for rows, data, offsets in text_slices(batches):
            whole = data.tobytes()
            found = np.array([fingerprint(whole[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_hash", "print"])

    kind = shaped.schema["doc_id"].dataType.simpleString()
    return shaped.mapInArrow(work, f"doc_id {kind}, text_hash long, print long")


class _Groups:
    """Which rows of a bucket are linked, directly or not."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> list[int]:
        """Join pairs; returns those that joined two groups."""
        parent, used = {}, []

        def root(x):
            while x in parent:
                x = parent[x]
            return x
        for k, (a, b) in enumerate(zip(self.of[left].tolist(), self.of[right].tolist())):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
                used.append(k)
        if parent:
            moved = np.arange(len(self.of))
            moved[list(parent)] = [root(x) for x in parent]
            self.of = moved[self.of]
        return used


def close_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key within ``radius`` bits that connect all such rows; ``keys`` are sorted."""
    n, groups, links = len(keys), _Groups(len(keys)), []
    words = -(-n // 64)
    bits = np.zeros((words + 1) * 64, bool)
    planes = np.zeros((64, 2 * words + 2), np.uint64)
    for b in range(64):
        bits[:n] = prints >> np.uint64(b) & np.uint64(1)
        planes[b, :words + 1] = np.packbits(bits, bitorder="little").view(np.uint64)
    counter_bits = max(1, radius.bit_length())
    first = (1 << counter_bits) - 1 - radius  # counters that start here overflow beyond the radius
    rows = np.arange(n)
    for step in range(1, n):
        rows = rows[:np.searchsorted(rows, n - step)]
        rows = rows[keys[rows] == keys[rows + step]]  # rows with a partner that far on; fewer each time
        if not len(rows):
            break
        apart = rows[groups.of[rows] != groups.of[rows + step]]
        if not len(apart):
            continue
        bits[:] = False
        bits[apart] = True
        alive = np.packbits(bits, bitorder="little").view(np.uint64)
        at = np.flatnonzero(alive)
        alive = alive[at]
        counters = [np.full(len(at), _FULL if first >> k & 1 else 0, np.uint64) for k in range(counter_bits)]
        skip, shift = step // 64, np.uint64(step % 64)
        for b in range(64):
            there = planes[b, at + skip]
            if shift:
                there = there >> shift | planes[b, at + skip + 1] << (np.uint64(64) - shift)
            carry = planes[b, at] ^ there
            for k in range(counter_bits):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            alive &= ~carry
            if b % 8 == 7:
                left = alive != 0
                if not left.any():
                    break
                if not left.all():
                    at, alive, counters = at[left], alive[left], [c[left] for c in counters]
        else:
            near = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
            word, bit = np.nonzero(near)
            left = at[word] * 64 + bit
            used = groups.link(left, left + step)
            links.append(np.stack([left[used], left[used] + step]))
    found = np.concatenate(links, axis=1) if links else np.zeros((2, 0), int)
    return found[0], found[1]


def _compare(rows: DataFrame, radius: int, tile: int | None) -> DataFrame:
    """Links (a, b) of rows (key, print) that share a key; rows of buckets above ``tile`` come back as (key, a, block)."""

    def work(batches):
        keys, prints, large, blocks = np.zeros(0, np.int64), np.zeros(0, np.int64), None, 0

        def settle(last: bool):
            nonlocal keys, prints, large, blocks
            cut = np.flatnonzero(np.diff(keys)) + 1
            starts, stops = np.concatenate([[0], cut]), np.concatenate([cut, [len(keys)]])
            sizes = stops - starts
            over = sizes > tile if tile else np.zeros(len(sizes), bool)
            if large is not None:
                over[0] |= bool(keys[0] == large)
            wait = 0 if last or over[-1] else int(sizes[-1])  # the last bucket may go on
            for a, b in zip(starts[over], stops[over]):
                blocks = blocks if keys[a] == large else 0
                large = int(keys[a])
                for at in range(a, b, tile // 2):
                    part = prints[at:min(b, at + tile // 2)]
                    yield large, part, None, blocks
                    blocks += 1
            small = np.repeat(~over & (sizes > 1), sizes)
            if wait:
                small[-wait:] = False
            k, p = keys[small], prints[small]
            left, right = close_pairs(k, p.view(np.uint64), radius)
            yield None, p[left], p[right], None
            keys, prints = keys[len(keys) - wait:], prints[len(prints) - wait:]

        def rows_of(found):
            for key, a, b, block in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b),
                         pa.array([key] * len(a), pa.int64()), pa.array([block] * len(a), pa.int64())],
                        names=["a", "b", "key", "block"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if len(keys) >= ROWS_AT_ONCE:
                yield from rows_of(settle(False))
        if len(keys):
            yield from rows_of(settle(True))

    return (rows.select("key", "print").repartition("key").sortWithinPartitions("key")
            .mapInArrow(work, "a long, b long, key long, block long"))


def band_masks(fingerprints: int, radius: int, bucket: int = BUCKET) -> list[int]:
    """Bits of each key, so that two fingerprints within the radius share a key and few others do.

    Takes the fewest bands a key whose bits tell evenly spread fingerprints apart
    into buckets of at most ``bucket``.
    """
    agree = 2
    while fingerprints > bucket << 64 * agree // (radius + agree):
        agree += 1
    bands = radius + agree
    edges = [64 * i // bands for i in range(bands + 1)]
    return [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(bands), agree)]


def links(prints: DataFrame, radius: int, tile: int = TILE, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``radius`` bits, directly or not."""
    signed = [m - 2**64 if m >= 2**63 else m for m in band_masks(prints.count(), radius, bucket)]
    rows = prints.select("print", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])).alias("key"))
    found = _compare(rows, radius, tile).checkpoint()
    large = found.where("key is not null")
    sizes = large.groupBy("key").agg(F.max("block").alias("last"))
    tiles = (large.join(sizes, "key").select("key", "block", F.col("a").alias("print"),
                                             F.explode(F.sequence(F.lit(0), "last")).alias("other"))
             .select("print", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key")))
    return found.where("key is null").select("a", "b").unionByName(_compare(tiles, radius, None).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, text_hash, print, component_id, keeper) of every document.

    ``component_id`` is the smallest id reachable over links, the document's own
    included; null only if no id of the group is known.  ``keeper`` marks the
    one row (of equal rows: each) that stands for the group.  Documents without
    words share fingerprint 0 and are linked like any other.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle, doc_id, text).checkpoint()
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash"))
    distinct = rows.groupBy("print").agg(best.alias("first")).checkpoint()
    parts = linked_components(links(distinct, radius), "a", "b")
    joined = (distinct.join(parts, distinct["print"] == parts["node"], "left")
              .select("print", "first", F.coalesce("component", "print").alias("component")))
    firsts = joined.groupBy("component").agg(F.min("first").alias("first"))
    groups = joined.drop("first").join(firsts, "component").select("print", "first")
    return rows.join(groups, "print").select(
        "doc_id", "text_hash", "print", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("keeper"))


def keep_one_of_each(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stand for their groups, one row each, with their own columns."""
    keepers = (near_duplicates(docs, shingle, radius, doc_id, text).where("keeper")
               .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), F.col("component_id").alias("_group"))
               .distinct())
    shaped = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[doc_id].alias("_doc"),
                         F.xxhash64(docs[text]).alias("_hash"))
    match = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text"))
    return (shaped.join(keepers, match, "left_semi").dropDuplicates(["_doc", "_hash"]).select("row.*"))
