"""Benchmark passages in training documents, also edited or paraphrased ones.

Seeds are short word n-grams of the test items, each the rarest in the corpus
among its neighbours; a copy with edits keeps some of them, while a passage made
of common words gives few false starts.  Where a document holds a seed, the
surrounding words are aligned with the item by Smith-Waterman, which tolerates
changed, missing and added words, and the score decides.

Test items are taken in blocks of bounded size, each compared with all
documents, so the benchmark may grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from somnus.llm.text import HashIndex, mix, term_hashes, text_bytes, text_slices
from somnus.session import ship_package

SEED_WORDS = 3
NEIGHBOURS = 4            # a seed is the rarest of so many n-grams in a row
MIN_SCORE = 0.5           # of the score that an exact copy of the whole item has
BLOCK_BYTES = 4 << 20     # text of test items compared at once
MATCH, CHANGE, GAP = 2, -1, -1


def _seeds(words: np.ndarray) -> np.ndarray:
    """Hash of the n-gram that begins at each word."""
    n = len(words) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = words[:n].copy()
    for k in range(1, SEED_WORDS):
        mixed = mix(mixed) + words[k:k + n]
    return mix(mixed)


class Items:
    """A block of test items: their words and where their n-grams lie."""

    def __init__(self, ids: list, texts: list[str]):
        words, owner = term_hashes(*text_bytes(pa.array(texts, pa.string())))
        self.ids = ids
        self.words = [words[owner == i] for i in range(len(ids))]
        grams = [_seeds(w) for w in self.words]
        self._grams = np.concatenate([*grams, np.zeros(0, np.uint64)])
        self._item = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
        self._place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, int)])
        self.known = np.unique(self._grams)

    def choose(self, frequency: dict[int, int]) -> None:
        """Keep the n-grams that are the rarest of some ``NEIGHBOURS`` in a row of their item."""
        count = np.array([frequency.get(int(g), 0) for g in self._grams], np.int64)
        chosen = np.zeros(len(count), bool)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(self._item, minlength=len(self.ids)))])
        for a, b in zip(bounds[:-1], bounds[1:]):
            for at in range(a, max(a + 1, b - NEIGHBOURS + 1)):
                if a < b:
                    chosen[at + int(np.argmin(count[at:min(b, at + NEIGHBOURS)]))] = True
        order = np.flatnonzero(chosen)
        order = order[np.argsort(self._grams[order], kind="stable")]
        self._seeds, self._of, self._at = self._grams[order], self._item[order], self._place[order]
        self.index = HashIndex(np.unique(self._seeds))

    def starts(self, hits: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hit, item, place in the item) of every item n-gram equal to the n-gram at a hit."""
        low, high = np.searchsorted(self._seeds, grams, "left"), np.searchsorted(self._seeds, grams, "right")
        many = high - low
        row = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(hits, many), self._of[row], self._at[row]


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each passage (a row of words) with the item in the same row."""
    width = np.arange(passages.shape[1] + 1) * -GAP
    score = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for i in range(items.shape[1]):
        diagonal = score[:, :-1] + np.where(passages == items[:, i:i + 1], MATCH, CHANGE)
        score[:, 1:] = np.maximum(np.maximum(diagonal, score[:, 1:] + GAP), 0)
        # a gap in the item runs along the row: the best earlier score less its distance
        score = np.maximum.accumulate(score + width, axis=1) - width
        best = np.maximum(best, score.max(axis=1))
    return best


def _search(items: Items, data: np.ndarray, offsets: np.ndarray, min_score: float) -> np.ndarray:
    """Rows (text, item, per mille of the full score, first word of the passage), the best of each pair."""
    words, owner = term_hashes(data, offsets)
    grams = _seeds(words)
    hits, _ = items.index.find(grams)
    hits = hits[owner[hits] == owner[hits + SEED_WORDS - 1]] if len(hits) else hits
    if not len(hits):
        return np.zeros((0, 4), np.int64)
    hit, item, place = items.starts(hits, grams[hits])
    sizes = np.array([len(w) for w in items.words])
    slack = sizes // 3 + 2
    begin = hit - place
    # hits of one copy lie near one diagonal; one alignment does for all within half the slack
    _, once = np.unique(np.stack([owner[hit], item, begin // np.maximum(slack[item] // 2, 1)]), axis=1, return_index=True)
    item, begin, text = item[once], begin[once], owner[hit[once]]
    order = np.argsort(sizes[item], kind="stable")
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    found = []
    for at in range(0, len(order), 512):  # alike lengths together, so that little is padded
        some = order[at:at + 512]
        length = int(sizes[item[some]].max())
        wide = length + 2 * int(slack[item[some]].max())
        columns = (begin[some] - slack[item[some]])[:, None] + np.arange(wide)
        inside = (columns >= bounds[text[some]][:, None]) & (columns < bounds[text[some] + 1][:, None])
        passages = np.where(inside, words[np.clip(columns, 0, len(words) - 1)], np.uint64(0))
        wanted = np.full((len(some), length), np.uint64(1))
        for row, i in enumerate(item[some]):
            wanted[row, :sizes[i]] = items.words[i]
        share = 1000 * align(passages, wanted) // (MATCH * sizes[item[some]])
        found.append(np.stack([text[some], item[some], share,
                               np.maximum(begin[some] - bounds[text[some]], 0)]))
    rows = np.concatenate(found, axis=1).T
    rows = rows[rows[:, 2] >= 1000 * min_score]
    rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[first]


def item_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[Items]:
    """The test items with at least ``SEED_WORDS`` words, a block of bounded size at a time."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(benchmark[item_id], benchmark[text].cast("string")).where(benchmark[text].isNotNull())
    for key, one in rows.toLocalIterator():
        if size and size + len(one) > BLOCK_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(key)
        texts.append(one)
        size += len(one)
    if ids:
        yield Items(ids, texts)


def _frequencies(texts: DataFrame, items: Items) -> dict[int, int]:
    """How often each n-gram of the items occurs in the corpus; as many numbers as the items have n-grams."""
    index = HashIndex(items.known)

    def work(batches):
        total = np.zeros(len(items.known), np.int64)
        for _, data, offsets in text_slices(batches):
            words, _ = term_hashes(data, offsets)
            _, which = index.find(_seeds(words))
            total += np.bincount(which, minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["gram", "n"])

    rows = texts.mapInArrow(work, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    return {int(items.known[r["gram"]]): r["n"] for r in rows}


def leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score, first_word) of every test item found in a document.

    A document and an item give one row, that of the best alignment.  ``score``
    is 1 for a whole exact copy; ``first_word`` is about where the passage
    begins.  Null and empty texts hold no leak, and an item with fewer than
    three words can't prove one.  Repeated rows and items are reported each for
    itself.
    """
    ship_package(docs.sparkSession)
    shaped = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("string").alias("text"))
    out = StructType([shaped.schema["doc_id"], benchmark.schema["item_id"], StructField("score", DoubleType()),
                      StructField("first_word", LongType())])
    found = docs.sparkSession.createDataFrame([], out)
    for items in item_blocks(benchmark):
        items.choose(_frequencies(shaped.select("text"), items))

        def work(batches, items=items):
            ids = pa.array(items.ids)
            for rows, data, offsets in text_slices(batches):
                hits = _search(items, data, offsets, min_score)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(hits[:, 0])), ids.take(pa.array(hits[:, 1])),
                     pa.array(hits[:, 2] / 1000), pa.array(hits[:, 3])], names=out.names)

        found = found.unionByName(shaped.mapInArrow(work, out))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that hold no test item, with their own columns; nothing is shuffled."""
    ship_package(docs.sparkSession)
    for items in item_blocks(benchmark):
        items.choose(_frequencies(docs.select(docs["text"].cast("string")), items))
        shaped = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].cast("string").alias("text"))

        def work(batches, items=items):
            for rows, data, offsets in text_slices(batches):
                clean = np.setdiff1d(np.arange(len(rows)), _search(items, data, offsets, min_score)[:, 0])
                yield rows.select([0]).take(pa.array(clean))

        docs = shaped.mapInArrow(work, shaped.select("row").schema).select("row.*")
    return docs
