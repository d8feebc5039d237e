"""Near duplicates by the overlap of their word shingles, found through HyperMinHash registers.

Each shingle falls into one of ``REGISTERS`` buckets, and a bucket keeps its
smallest hash as the number of leading zeros and a few bits of mantissa: two
bytes a register.  Groups of registers, the bands, are hashed; documents that
share a band are candidates.  For short texts an empty register takes over that
of another, chosen alike in all documents.

Large groups don't become pairs.  Every candidate is first compared with the
smallest one it shares a band with, which links most groups.  Only bands that
still hold documents of different groups are searched further, in tasks of
bounded size, and only across groups.  Registers estimate the overlap, corrected
for registers that agree by chance; what may reach the limit is confirmed on the
full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from somnus.llm.simhash import _Groups
from somnus.llm.text import LOWER, NOT_SPACE, RangeHash, mix, per_text, runs, text_slices
from somnus.operators.graph import linked_components
from somnus.session import checkpoint_root, ship_package, stored

BANDS, ROWS = 36, 5      # documents alike by 0.8 share no band once in a million times
REGISTERS = BANDS * ROWS
MANTISSA = 10
EMPTY = np.uint16(0xFFFF)
TILE = 2048              # documents of a band that one task compares
_ALL = np.uint64(2**64 - 1)
#: For an empty register the ones to ask, in this order.
_DONORS = np.random.default_rng(7).integers(0, REGISTERS, (4 * REGISTERS, REGISTERS))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of each text's different shingles, sorted; how many each text has).

    ASCII case and the white space between words don't matter.  A text with
    fewer words has one shingle of all of them, one without words none.
    """
    data = LOWER[data]
    starts, stops = runs(data, offsets, NOT_SPACE[data])
    counts = per_text(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    word = np.concatenate([RangeHash(data, seed=9).of(starts, stops), np.zeros(words, np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.minimum(np.repeat(np.cumsum(counts), counts) - np.arange(len(text)), words)  # words from here on
    first = np.arange(len(text)) == np.repeat(np.cumsum(counts) - counts, counts)
    whole = (left == words) | first
    at, left, text = np.flatnonzero(whole), left[whole].astype(np.uint64), text[whole]
    hashes = mix(left + np.uint64(1))
    for k in range(words):
        hashes = np.where(left > k, mix(hashes * np.uint64(0x9E3779B97F4A7C15) + word[at + k]), hashes)
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))
    return hashes[new], np.bincount(text[new], minlength=len(counts))


def registers_of(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The registers of each set."""
    smallest = np.full(len(sizes) * REGISTERS, _ALL)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(smallest, np.repeat(np.arange(len(sizes)) * REGISTERS, sizes) + bucket, mix(hashes ^ np.uint64(0xA5)))
    fraction, exponent = np.frexp(smallest.astype(float))
    zeros = np.clip(64 - exponent, 0, 62)
    found = zeros << MANTISSA | np.clip(((2 * fraction - 1) * 2**MANTISSA).astype(np.int64), 0, 2**MANTISSA - 1)
    return np.where(smallest == _ALL, EMPTY, found.astype(np.uint16)).reshape(-1, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A hash of each band of each set that isn't empty."""
    full = registers.copy()
    row, place = np.nonzero(registers == EMPTY)
    for donors in _DONORS:
        if not len(row):
            break
        full[row, place] = registers[row, donors[place]]
        still = full[row, place] == EMPTY
        row, place = row[still], place[still]
    if len(row):  # hardly ever: all that were asked are empty
        full[row, place] = registers[row, np.argmax(registers[row] != EMPTY, axis=1)]
    keys = np.tile(mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(1)), (len(full), 1))
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + full[:, k::ROWS])
    return keys


def may_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these registers can share ``percent`` of their union.

    Registers of sets that share nothing agree with a probability of
    0.72 * 2^-MANTISSA * ab / (a + b)^2; this share is taken off the estimate.
    Five standard deviations of the estimate are allowed for.
    """
    used = np.maximum(((a != EMPTY) | (b != EMPTY)).sum(axis=1), 1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    chance = 0.72 / 2**MANTISSA * size_a * size_b / (size_a + size_b).astype(float) ** 2
    estimate = (equal - chance * (used - equal)) / used
    limit = percent / 100
    fits = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    return fits & (estimate >= limit - 5 * np.sqrt(limit * (1 - limit) / used))


def overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union."""
    place = np.minimum(np.searchsorted(a, b), len(a) - 1)
    common = int((a[place] == b).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _links_to_hubs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that overlap."""
    def work(batches):
        for batch in batches:
            a, b = _sets(batch.column(2)), _sets(batch.column(3))
            sizes = [np.array([len(x) for x in side]) for side in (a, b)]
            near = may_overlap(_registers(batch.column(4)), _registers(batch.column(5)), *sizes, percent)
            near[near] = [overlap(a[i], b[i], percent) for i in np.flatnonzero(near)]
            yield batch.select([0, 1]).filter(pa.array(near))

    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"s{name}"), F.col("registers").alias(f"r{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb", "ra", "rb")
            .mapInArrow(work, "a long, b long"))


def _links_across_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links between rows (key, node, component, shingles, registers) that share a key but no component yet."""
    def work(batches):
        rows, size, last = [], 0, None

        def search(table):
            keys, nodes = table.column(0).to_numpy(), table.column(1).to_numpy()
            _, component = np.unique(table.column(2).to_numpy(), return_inverse=True)
            sets = _sets(table.column(3).combine_chunks())
            registers = _registers(table.column(4).combine_chunks())
            sizes, groups, apart, links = np.array([len(s) for s in sets]), _Groups(component.max() + 1), set(), []
            left = np.arange(len(keys))
            for step in range(1, len(keys)):
                left = left[left < len(keys) - step]
                left = left[keys[left] == keys[left + step]]
                if not len(left):
                    break
                here = left[groups.of[component[left]] != groups.of[component[left + step]]]
                for at in range(0, len(here), 4096):
                    i = here[at:at + 4096]
                    near = i[may_overlap(registers[i], registers[i + step], sizes[i], sizes[i + step], percent)]
                    for a, b in zip(near.tolist(), (near + step).tolist()):
                        pair = (min(nodes[a], nodes[b]), max(nodes[a], nodes[b]))
                        if pair in apart or groups.of[component[a]] == groups.of[component[b]]:
                            continue
                        if overlap(sets[a], sets[b], percent):
                            groups.link(component[[a]], component[[b]])
                            links.append(pair)
                        else:
                            apart.add(pair)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            keys = batch.column(0).to_numpy()
            while batch.num_rows:
                cut = int(np.searchsorted(keys, keys[0], "right"))  # rows come sorted by key
                if keys[0] != last and size >= TILE:
                    yield search(pa.Table.from_batches(rows))
                    rows, size = [], 0
                last = keys[0]
                rows.append(batch.slice(0, cut))
                size += cut
                batch, keys = batch.slice(cut), keys[cut:]
        if rows:
            yield search(pa.Table.from_batches(rows))

    return (members.select("key", "node", "component", "shingles", "registers").repartition("key")
            .sortWithinPartitions("key").mapInArrow(work, "a long, b long"))


def _tiled(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows (key, node, component) of bands, those above ``TILE`` cut into blocks that meet two by two."""
    blocks = F.ceil(2 * F.col("n") / TILE).cast("int")
    rows = members.join(sizes, "key").withColumn("blocks", F.when(F.col("n") > TILE, blocks).otherwise(1))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.when(F.col("blocks") == 1, F.col("key")).otherwise(
                        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))).alias("key"),
                    "node", "component"))


def near_duplicates(docs: DataFrame, words: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked if their sets of ``words``-word shingles share
    ``percent`` of their union.  ``component_id`` is the smallest id reachable
    over links, the document's own included; null only if no id of the group is
    known.  ``kept`` marks the documents with this id (all rows that repeat it).
    A null text, or one without words, is linked with nothing.  Sets and shingles
    are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    shaped = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"), docs[text].cast("string").alias("text"))

    def node_of(hashes, sizes):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
        stops = np.concatenate([[0], np.cumsum(sizes)])
        return mix(sums[stops[1:]] - sums[stops[:-1]] + sizes.astype(np.uint64)).view(np.int64)

    def sketch(batches):
        for rows, data, offsets in text_slices(batches):
            hashes, sizes = shingle_sets(data, offsets, words)
            keys = band_keys(registers_of(hashes, sizes)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(sizes), pa.array(node_of(hashes, sizes), mask=sizes == 0),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))],
                names=["doc_id", "text_hash", "n_shingles", "node", "keys"])

    kind = shaped.schema["doc_id"].dataType.simpleString()
    rows = stored(shaped.mapInArrow(sketch, f"doc_id {kind}, text_hash long, n_shingles long, node long, keys array<long>"), "sketches")
    sets = rows.where("node is not null").groupBy("node").agg(F.min("text_hash").alias("text_hash"), F.first("keys").alias("keys"))
    banded = sets.select("node", "text_hash", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("hub")).where("n > 1")
    members = stored(banded.join(shared, "key"), "bands")

    def full(batches):
        for _, data, offsets in text_slices(batches):
            hashes, sizes = shingle_sets(data, offsets, words)
            stops = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(node_of(hashes, sizes)), pa.array([hashes[a:b].tobytes() for a, b in zip(stops[:-1], stops[1:])], pa.binary()),
                 pa.array([r.tobytes() for r in registers_of(hashes, sizes)], pa.binary())],
                names=["node", "shingles", "registers"])

    wanted = members.select("text_hash").distinct()
    # copies of a text are left out before the shuffle
    texts = shaped.select("text_hash", "text").dropDuplicates(["text_hash"]).join(wanted, "text_hash", "left_semi").select("text")
    sets = stored(texts.mapInArrow(full, "node long, shingles binary, registers binary"), "shingles")

    pairs = members.groupBy(F.col("node").alias("a")).agg(F.min("hub").alias("b")).where("a <> b")
    to_hubs = stored(_links_to_hubs(pairs, sets, percent), "links")
    groups = linked_components(to_hubs, "a", "b")
    grouped = members.select("key", "node").join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    grouped = stored(grouped, "groups")
    # bands with the same members are searched once
    open_ = (grouped.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.expr("bit_xor(xxhash64(node))").alias("who"))
             .where("low <> high").groupBy("who", "n").agg(F.min("key").alias("key")).select("key", "n"))
    across = _links_across_groups(_tiled(grouped, open_).join(sets, "node"), percent)
    parts = linked_components(to_hubs.unionByName(across), "a", "b")

    joined = (rows.select("doc_id", "n_shingles", "node").join(parts, "node", "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component")))
    firsts = joined.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return (joined.join(firsts, "component", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))
