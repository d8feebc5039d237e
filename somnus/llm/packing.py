"""Packing documents into training windows of a fixed number of tokens.

Each task packs its own rows online by the sum-of-squares rule: a document goes
to the fill level where it keeps the squared counts of partially filled windows
smallest, so no level collects windows that nothing fits.  The counts are one
array over the levels.  A text longer than a window fills whole windows first.
A task holds back only as many documents as the open windows have room for, and
cuts these at the end to fill the gaps, which leaves about one partial window
for each task.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from somnus.llm.tokens import encoded_batches, read_definition
from somnus.session import ship_package


class SquaresPacker:
    """Places lengths into windows; tracks how many open windows have each fill level."""

    def __init__(self, window: int, first_id: int = 0):
        self.window, self._next = window, first_id
        self._counts = np.zeros(window + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(window + 1)]
        self.room = 0  # tokens that still fit into the open windows

    def place(self, length: int) -> tuple[int, int]:
        """(window, offset) for a piece of 1 to ``window`` tokens.

        Moving a window from level h to h + length changes the sum of squares
        by 2 * (count[h + length] - count[h] + 1); full and empty windows don't
        count.  On a tie the fullest window is taken.
        """
        counts = self._counts
        above = counts[length:].copy()
        above[-1] = 0
        change = 2 * (above - counts[:self.window + 1 - length] + 1)
        change[-1] -= 1  # the window becomes full and leaves the counts
        change[0] = 1 + 2 * above[0] if length < self.window else 0
        usable = counts[:self.window + 1 - length] > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        if level:
            home = self._open[level].pop()
            counts[level] -= 1
        else:
            home, self._next = self._next, self._next + 1
            self.room += self.window
        self.room -= length
        if level + length < self.window:
            self._open[level + length].append(home)
            counts[level + length] += 1
        return home, level

    def gaps(self) -> list[tuple[int, int]]:
        """(window, fill) of the open windows, fullest first; they count as closed from now on."""
        left = [(home, level) for level in range(self.window - 1, 0, -1) for home in self._open[level]]
        self._counts[:] = 0
        self._open = [[] for _ in range(self.window + 1)]
        return left

    def fresh(self) -> int:
        self._next += 1
        return self._next - 1


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048,
         text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Pieces of all documents: ``doc`` (the ``keep`` columns), start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian unsigned 32-bit integers.  Every text (null:
    empty) gets ``end_id`` after its ids, each id lies in exactly one piece, and
    pieces fill their sequence from offset 0 without a gap.  Repeated rows are
    packed as often as they occur.  Rows stay where they are: nothing is
    shuffled, and a task that runs again packs alike.
    """
    ship_package(docs.sparkSession)
    definition = read_definition(tokenizer_file)
    kept = docs.columns if keep is None else keep
    shaped = docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"), docs[text].cast("string").alias("text"))
    kinds = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
             ("sequence_id", pa.int64()), ("offset", pa.int64())]

    def work(batches):
        packer = SquaresPacker(window, first_id=TaskContext.get().partitionId() << 40)
        held: deque = deque()
        held_tokens, docs_out, pieces, size = 0, [], [], 0

        def piece(doc, ids, start, length, home, offset):
            nonlocal size
            size += length
            docs_out.append(doc)
            pieces.append((start, length, ids[start:start + length].astype("<u4").tobytes(), len(ids), home, offset))

        def flush():
            nonlocal docs_out, pieces, size
            columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*pieces), kinds)]
            rows = pa.concat_arrays(docs_out)
            docs_out, pieces, size = [], [], 0
            return pa.RecordBatch.from_arrays([rows, *columns], names=["doc", *(n for n, _ in kinds)])

        for rows, ids, stops in encoded_batches(batches, definition, end_id=end_id):
            column = rows.column(0)
            for i, (a, b) in enumerate(zip(stops[:-1].tolist(), stops[1:].tolist())):
                held.append((column.slice(i, 1), ids[a:b]))
                held_tokens += b - a
                while held and held_tokens - len(held[0][1]) >= packer.room:
                    doc, tokens = held.popleft()
                    held_tokens -= len(tokens)
                    for start in range(0, len(tokens), window):
                        length = min(window, len(tokens) - start)
                        piece(doc, tokens, start, length, *packer.place(length))
                if size >= 1 << 20:
                    yield flush()
        gaps = deque(packer.gaps())
        home, fill = gaps.popleft() if gaps else (packer.fresh(), 0)
        for doc, ids in held:
            start, total = 0, len(ids)
            while start < total:
                if fill == window:
                    home, fill = gaps.popleft() if gaps else (packer.fresh(), 0)
                length = min(window - fill, total - start)
                piece(doc, ids, start, length, home, fill)
                start, fill = start + length, fill + length
            if size >= 1 << 20:
                yield flush()
        if pieces:
            yield flush()

    out = StructType([StructField("doc", shaped.schema["doc"].dataType)])
    for name, kind in kinds:
        out = out.add(name, "binary" if kind == pa.binary() else "long")
    return shaped.mapInArrow(work, out)
