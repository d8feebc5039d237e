"""Removing byte strings of a minimum length that occur more than once in a corpus.

All windows of ``length`` bytes that are equal hold the same smallest n-gram
hash, their anchor.  A text is cut into pieces, runs of windows with one anchor,
so equal windows always meet under one anchor, wherever they stand, and no
window is compared with the rest of the corpus.  Equal pieces are counted once
before anything is gathered; a piece that occurs twice repeats as a whole.

Different pieces of an anchor can only share a window if they agree on most of
it at the same distance from the anchor; hashes of such stretches leave out most
pieces.  The others are searched for common windows in a
Burrows-Wheeler transform of their bytes.  Starting from the empty string,
strings are extended backward breadth first; each step finds the places in
suffix order where neighbours agree in exactly one more byte.  The expansion
stops at the minimum length: neighbours not told apart by then share a window.
An anchor with more bytes than fit one search has its windows counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from somnus.llm.text import RangeHash, text_slices
from somnus.session import run_folder, ship_package

GRAM = 32
SLICE_BYTES = 1 << 19    # text that is cut at once
SEARCH_BYTES = 1 << 20   # text that one search holds
STRETCHES = 8            # hashed places of a window around its anchor
DENSE_BYTES = 2 << 20    # different pieces of one anchor above this are counted by hash


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _leading(grams: np.ndarray) -> np.ndarray:
    """The bits of an n-gram's hash that name an anchor."""
    return grams >> np.uint64(24)


def _anchors(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest n-gram (its leading bits) of every window, and whether it stands there more than once."""
    low = np.uint64((1 << 24) - 1)
    place = np.arange(len(grams), dtype=np.uint64) & low
    high = grams & ~low
    first = _sliding_minimum(high | place, width)
    last = _sliding_minimum(high | (low - place), width)
    return _leading(first), (first & low) != low - (last & low)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor, hash, folded) of the pieces of texts that have a window.

    A folded piece holds its anchor twice, so its own windows may be equal.
    """
    gram = min(GRAM, length // 2)
    width = length - gram + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    grams = np.arange(len(data) - gram + 1)
    anchors, twice = _anchors(RangeHash(data, seed=3).of(grams, grams + gram), width)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= offsets[text + 1]
    first = inside.copy()
    first[1:] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(inside & np.append((anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], True)) + 1
    # repetitive text can have one anchor for very long; such a run is cut
    parts = -(-(ends - starts) // width)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(starts, parts) + number * width
    windows = np.minimum(np.repeat(ends, parts) - begins, width)
    twice = np.concatenate([[0], np.cumsum(twice)])
    return (text[begins], begins - offsets[text[begins]], windows, anchors[begins],
            RangeHash(data, seed=4).of(begins, begins + windows + length - 1), twice[begins + windows] > twice[begins])


def suffix_order(symbols: np.ndarray, piece_end: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by their next ``depth`` symbols or more, a piece's end (0) included.

    No two ends are equal: where pieces end alike, the earlier one comes first.
    """
    n = len(symbols)
    ahead = piece_end - np.arange(n)  # symbols before the end of the piece
    key = np.zeros(n, np.int64)
    for k in range(7):
        key <<= 9
        key[:n - k] |= np.where(ahead[:n - k] > k, symbols[k:], 0)
    order = np.argsort(key, kind="stable")
    step, rank = 7, np.zeros(n, np.int64)
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)  # places in order whose suffixes aren't told apart yet
        if not len(places) or step >= depth:
            return order
        some = order[places]
        later = np.where(ahead[some] >= step, rank[np.minimum(some + step, n - 1)], some - n)
        key = rank[some] * (2 * n) + later + n
        within = np.argsort(key, kind="stable")
        order[places] = some[within]
        key = key[within]
        fresh = np.append(True, key[1:] != key[:-1])
        new[places] |= fresh
        rank[order[places]] = np.maximum.accumulate(np.where(fresh, places, 0))
        step *= 2


def undivided(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True at places of the suffix order whose suffix shares ``length`` symbols or more with the one before.

    Breadth-first backward extension over the Burrows-Wheeler transform.  A step
    takes the intervals of strings of one length, extends each by every symbol
    that stands before it, and sets the right borders that aren't set yet: there
    neighbours agree in exactly that many symbols.  Only intervals with a new
    border are extended further, so each border is found once.
    """
    n = len(symbols)
    before = np.where(order > 0, symbols[order - 1], 0)
    to = np.empty(n, np.int64)
    to[np.argsort(before, kind="stable")] = np.arange(n)  # place of the suffix that is one symbol longer
    sizes = np.bincount(symbols, minlength=257)
    divided = np.zeros(n + 1, bool)
    divided[[0, n]] = True
    ends = np.cumsum(sizes)
    # length 0: one interval for each symbol, and one for each end of a piece
    low = np.concatenate([np.arange(sizes[0]), (ends - sizes)[1:][sizes[1:] > 0]])
    high = np.concatenate([np.arange(sizes[0]) + 1, ends[1:][sizes[1:] > 0]])
    divided[high] = True
    first_symbol = symbols[order]
    for _ in range(1, length):
        if not len(low):
            break
        size = high - low
        interval = np.repeat(np.arange(len(low)), size)
        place = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        held = before[place] > 0
        target, interval = to[place[held]], interval[held]
        if not len(target):
            break
        sort = np.argsort(target)
        target, interval = target[sort], interval[sort]
        symbol = first_symbol[target]
        cut = np.flatnonzero((interval[1:] != interval[:-1]) | (symbol[1:] != symbol[:-1])) + 1
        low, high = target[np.append(0, cut)], target[np.append(cut - 1, len(target) - 1)] + 1
        fresh = ~divided[high]
        low, high = low[fresh], high[fresh]
        divided[high] = True
    return ~divided[:n]


def may_share(pieces: list[bytes], anchors: np.ndarray, length: int) -> np.ndarray:
    """Whether each piece can share a window with another piece, or hold one twice.

    Equal windows hold their anchor at the same distance from their start.  With
    this distance rounded down to a step, the stretch that begins so far before
    the anchor and is a step shorter than a window lies in both windows.
    """
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    data, gram = np.frombuffer(b"".join(pieces), np.uint8), min(GRAM, length // 2)
    at = np.arange(len(data) - gram + 1)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    held = np.flatnonzero(_leading(RangeHash(data, seed=3).of(at, at + gram)) == anchors[piece[:len(at)]])
    step = max(1, (length - gram) // STRETCHES)
    begin = (held[:, None] - np.arange(0, length - gram + 1, step)).ravel()
    piece = np.repeat(piece[held], len(begin) // max(1, len(held)))
    inside = (begin >= (ends - sizes)[piece]) & (begin + length - step <= ends[piece])
    begin, piece = begin[inside], piece[inside]
    _, same, times = np.unique(RangeHash(data, seed=10).of(begin, begin + length - step), return_inverse=True, return_counts=True)
    found = np.zeros(len(pieces), bool)
    found[piece[times[same] > 1]] = True
    return found


def repeated_windows(pieces: list[bytes], times: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its windows occur again in any piece; ``times`` counts equal pieces."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[ends] = 0
    order = suffix_order(symbols, np.repeat(ends, sizes + 1), length)
    same = undivided(symbols, order, length)
    same[:-1] |= same[1:]
    again = np.zeros(len(symbols), bool)
    again[order] = same
    return [again[e - s:e - length + 1] | (t > 1) for e, s, t in zip(ends, sizes, times)]


def _stretches(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


_PIECE = ["anchor", "piece", "windows"]
_FOUND = "anchor long, piece long, windows int, stretches array<struct<first: int, last: int>>"


def _search(length: int):
    """Searches the different pieces of whole anchors, as many together as ``SEARCH_BYTES`` allow."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def work(batches: Iterator[pa.RecordBatch]):
        waiting: dict = {}
        size, anchor = 0, None

        def search():
            near = may_share([b for b, _ in waiting.values()], np.array([k[0] for k in waiting], np.int64).view(np.uint64), length)
            keys = [k for k, n in zip(waiting, near) if n]
            flags = repeated_windows([waiting[k][0] for k in keys], np.array([waiting[k][1] for k in keys]), length) if keys else []
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                 pa.array([k[2] for k in keys], pa.int32()), pa.array([_stretches(f) for f in flags], kind)],
                names=[*_PIECE, "stretches"])

        for batch in batches:
            for a, piece, windows, times, data in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if a != anchor and size >= SEARCH_BYTES:
                    yield search()
                    waiting, size = {}, 0
                anchor = a
                if (a, piece, windows) not in waiting:
                    size += len(data)
                    waiting[a, piece, windows] = data, times
        if waiting:
            yield search()
    return work


def _count_by_hash(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of pieces whose anchor has too many for one search."""

    def work(batches):
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            counts = rows.column(2).to_numpy().astype(np.int64)
            number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.repeat(offsets[:-1], counts) + number
            row = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(i).take(row) for i in range(4)), pa.array(number.astype(np.int32)),
                 *(pa.array(RangeHash(data, seed).of(at, at + length).view(np.int64)) for seed in (5, 6))],
                names=[*_PIECE, "times", "window", "h1", "h2"])

    windows = pieces.select(*_PIECE, "times", F.col("data")).mapInArrow(
        work, "anchor long, piece long, windows int, times long, window int, h1 long, h2 long")
    common = windows.groupBy("h1", "h2").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    found = windows.join(common, ["h1", "h2"], "left_semi")
    return found.groupBy(*_PIECE).agg(F.collect_list(F.struct(
        F.col("window").alias("first"), F.col("window").alias("last"))).alias("stretches"))


def _row_key(doc_id: Column, text: Column) -> list[Column]:
    """Rows with equal keys have equal ids and texts, and so the same repeats."""
    return [F.xxhash64(doc_id, text).alias("k1"), F.xxhash64(F.lit(1), text, doc_id).alias("k2")]


def repeats(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text",
            dense_bytes: int = DENSE_BYTES) -> DataFrame:
    """(k1, k2, spans) of the rows that hold repeated strings; ``spans`` are (start, stop) byte ranges that may overlap."""
    spark = docs.sparkSession
    ship_package(spark)
    shaped = docs.select(*_row_key(docs[doc_id], docs[text]), docs[text].cast("string").alias("text"))

    def cut(batches):
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            row, start, windows, anchor, piece, folded = cut_pieces(data, offsets, length)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(row), rows.column(1).take(row), pa.array(start), pa.array(windows.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(folded)],
                names=["k1", "k2", "start", "windows", "anchor", "piece", "folded"])

    folder = run_folder(spark, "repeats")
    shaped.mapInArrow(cut, "k1 long, k2 long, start long, windows int, anchor long, piece long, folded boolean"
                      ).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    kinds = pieces.groupBy(*_PIECE).agg(F.count(F.lit(1)).alias("times"), F.max("folded").alias("folded"),
                                          F.min(F.struct("k1", "k2", "start")).alias("at"))
    anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least"),
                                          F.max("folded").alias("folded"),
                                          F.sum(F.col("windows") + F.lit(length - 1)).alias("bytes"))
    open_ = anchors.where("least = 1 and (kinds > 1 or folded)").select("anchor", (F.col("bytes") > dense_bytes).alias("dense"))
    wanted = (kinds.join(open_, "anchor").groupBy("at.k1", "at.k2").agg(F.collect_list(F.struct(
        *_PIECE, "times", "dense", F.col("at.start").alias("start"))).alias("wanted")))
    data = F.col("text").cast("binary")
    (shaped.join(wanted, ["k1", "k2"])
     .select(F.explode(F.transform("wanted", lambda p: F.struct(
                     *[p[c].alias(c) for c in (*_PIECE, "times", "dense")],
                     F.substring(data, (p["start"] + 1).cast("int"), p["windows"] + F.lit(length - 1)).alias("data")))).alias("p"))
     .select("p.*").write.parquet(f"{folder}-different"))
    different = spark.read.parquet(f"{folder}-different")
    searched = (different.where("not dense").select(*_PIECE, "times", "data").repartition("anchor")
                .sortWithinPartitions("anchor").mapInArrow(_search(length), _FOUND))
    whole = kinds.where("times > 1").select(*_PIECE, F.array(F.struct(
        F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))).alias("stretches"))
    found = (searched.unionByName(_count_by_hash(different.where("dense"), length)).where(F.size("stretches") > 0)
             .unionByName(whole))
    spans = pieces.join(found, _PIECE).select("k1", "k2", F.transform("stretches", lambda s: F.struct(
        (F.col("start") + s["first"]).alias("start"), (F.col("start") + s["last"] + length).alias("stop"))).alias("spans"))
    return spans.groupBy("k1", "k2").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_repeats(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text",
                keep: list[str] | None = None, dense_bytes: int = DENSE_BYTES) -> DataFrame:
    """``doc`` (the ``keep`` columns), n_bytes, n_removed, n_spans, kept and changed_text of every document.

    Every byte is removed that a string of ``length`` bytes covers which starts
    anywhere else too, in the same text or another; strings never cross texts
    and are judged on the input, so all copies go.  ``kept`` has the bytes that
    are left, ``changed_text`` the same as text without characters cut in two
    (null if nothing was removed).  A null text is empty.  Repeated rows are
    copies of each other.
    """
    found = repeats(docs, length, doc_id, text, dense_bytes)
    kept = docs.columns if keep is None else keep
    shaped = docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"), *_row_key(docs[doc_id], docs[text]),
                         F.coalesce(docs[text].cast("string"), F.lit("")).cast("binary").alias("data"))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, rows = batch.slice(at, 500), []
                for data, spans in zip(some.column(1).to_pylist(), some.column(2).to_pylist()):
                    parts, end, n_spans = [], 0, 0
                    for a, b in sorted((s["start"], s["stop"]) for s in spans or ()):
                        if a > end or not n_spans:
                            parts.append(data[end:a])
                            n_spans += 1
                        end = max(end, b)
                    parts.append(data[end:])
                    left = b"".join(parts)
                    rows.append((len(data), len(data) - len(left), n_spans, left,
                                 left.decode("utf-8", "ignore") if n_spans else None))
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))]
                yield pa.RecordBatch.from_arrays([some.column(0), *columns],
                                                 names=["doc", "n_bytes", "n_removed", "n_spans", "kept", "changed_text"])

    out = (StructType([shaped.schema["doc"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
           .add("kept", "binary").add("changed_text", "string"))
    return shaped.join(found, ["k1", "k2"], "left").select("doc", "data", "spans").mapInArrow(cut, out)
