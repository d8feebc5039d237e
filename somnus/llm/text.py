"""Vectorised work on the UTF-8 bytes of text batches inside Spark tasks.

Texts reach a task as Arrow record batches.  The helpers here cut a batch into
slices of a few megabytes, find words and lines as byte ranges, and hash any
range in constant time, so that per-word work runs in numpy on whole slices.
A null text counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from somnus.session import ship_package

SLICE_BYTES = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_class(members: bytes, inverse: bool = False) -> np.ndarray:
    """A 256-entry table that tells whether a byte belongs to ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return ~table if inverse else table


NOT_SPACE = byte_class(WHITE_SPACE, inverse=True)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets with one more entry than texts)."""
    column = pc.fill_null(column, "") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, values = column.buffers()
    if not len(column) or values is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: int = -1,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of at most ``limit`` bytes of text, but at least one row."""
    for batch in batches:
        index = column % batch.num_columns
        data, offsets = text_bytes(batch.column(index))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield (batch.slice(row, stop - row), data[offsets[row]:offsets[stop]],
                   offsets[row:stop + 1] - offsets[row])
            row = stop


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the maximal runs of ``inside`` bytes; runs never cross texts."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    begin, end = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begin], last[end] = inside[begin], inside[end]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions fall into each text."""
    return np.diff(np.searchsorted(positions, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """64-bit hashes of byte ranges of one slice, each in constant time.

    A polynomial in an odd base modulo 2^64 over random byte values; equal byte
    strings have equal hashes wherever they stand.  Different ``seed`` values
    give independent hashes.
    """

    BASE = 0x9E3779B97F4A7C15
    _powers: dict[int, np.ndarray] = {}

    def __init__(self, data: np.ndarray, seed: int = 1):
        values = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
        terms = values[data]
        terms *= self._power(self.BASE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shift = self._power(pow(self.BASE, -1, 2**64), len(data) + 1)

    @classmethod
    def _power(cls, base: int, count: int) -> np.ndarray:
        known = cls._powers.get(base)
        if known is None or len(known) < count:
            steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            known = np.cumprod(steps, dtype=np.uint64)
            if count <= 4 * SLICE_BYTES:  # the tables of a huge text aren't kept
                cls._powers[base] = known
        return known[:count]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._shift[start] + (stop - start).astype(np.uint64))


def append_columns(frame: DataFrame, text: str, fields: StructType,
                   compute: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """``row`` (all columns of ``frame`` as one struct) and the computed ``fields`` of its text.

    ``compute`` takes the bytes and offsets of a slice of texts and returns one
    array per field.  Rows stay in their partition; nothing is shuffled.
    """
    ship_package(frame.sparkSession)
    shaped = frame.select(F.struct(*[frame[c] for c in frame.columns]).alias("row"),
                          frame[text].cast("string").alias("text"))

    def work(batches):
        for rows, data, offsets in text_slices(batches):
            columns = [pa.array(c) for c in compute(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], names=["row", *fields.names])

    return shaped.mapInArrow(work, StructType([StructField("row", shaped.schema["row"].dataType), *fields]))


class HashIndex:
    """Finds which of very many hashes are among a bounded set of known ones."""

    def __init__(self, known: np.ndarray):
        self.order = np.argsort(known)
        self._known = known[self.order]
        self._bits = np.uint64(max(16, int(len(known)).bit_length() + 5))
        self._maybe = np.zeros(1 << int(self._bits), bool)
        self._maybe[known >> (np.uint64(64) - self._bits)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``hashes`` that are known, their index among the known ones)."""
        at = np.flatnonzero(self._maybe[hashes >> (np.uint64(64) - self._bits)])
        if not len(self._known) or not len(at):
            return at[:0], at[:0]
        place = np.minimum(np.searchsorted(self._known, hashes[at]), len(self._known) - 1)
        hit = self._known[place] == hashes[at]
        return at[hit], self.order[place[hit]]


TERM = byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every run of letters and digits; ASCII case doesn't matter."""
    data = LOWER[data]
    starts, stops = runs(data, offsets, TERM[data])
    counts = per_text(starts, offsets)
    hashes = RangeHash(data).of(starts, stops) if len(starts) else np.zeros(0, np.uint64)
    return hashes, np.repeat(np.arange(len(counts)), counts)
