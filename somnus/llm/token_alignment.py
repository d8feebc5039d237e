"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both tokenizers cover a text's bytes.  Where tokens of both end, a group ends;
tokens whose bytes overlap are linked.  A pair of ids counts how many links of
the whole corpus it has, and every document learns how common its links are.

Counting is external.  Each task turns a block of documents into records of a
pair, that block and its number of links, sorted by the second tokenizer's id,
and cuts them by the low digits of this id into compressed runs.  All runs of a
digit meet in one task, where a heap merges them pair by pair.  As pairs of an id
come one after another, its most frequent partner is known before the next id
begins, and the counts stream back to the blocks they came from.  A pair costs a
block one record however often it occurs there, so no id is too frequent.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from somnus.llm.text import text_slices
from somnus.llm.tokens import WordTable, flat, library_encoder, ragged_take, read_definition, word_starts
from somnus.session import run_folder, ship_package

BLOCK_BYTES = 16 << 20   # text of a block
SLICE_BYTES = 1 << 19    # text that is aligned at once
CHUNK = 8192             # records of a run that are unpacked together
_SIDE = np.uint64(32)


def _join_rows(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all bytes, where each row starts, its length)."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum(sizes) - sizes, sizes


class WordAligner:
    """Links and groups of words, each with the blank or line break before it."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._first, self._second = library_encoder(first), SentencePieceProcessor(model_proto=second)
        letters = Tokenizer.from_str(first).get_vocab()
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the byte alphabet writes as themselves
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        entries = [b""] * (max(letters.values()) + 1)
        for token, number in letters.items():
            entries[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("the second tokenizer has pieces that go on after the end of a word")
        self._blank = self._second.piece_to_id("▁")
        self._bytes = (_join_rows(entries), _join_rows([
            bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]))
        self._digits = _join_rows([b"%d " % i for i in range(max(len(entries), len(pieces)))])

    def _encode_second(self, words: list[bytes]) -> list[list[int]]:
        """The library puts a blank before each text; words that begin with a line break have none."""
        found = self._second.encode([(w[1:] if w[:1] == b" " else w).decode() for w in words], num_threads=1)
        return [ids if w[:1] == b" " else ids[1:] if ids[0] == self._blank else [] for w, ids in zip(words, found)]

    def __call__(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each word: its links (second id, first id), its groups as text, and (covered, tokens, tokens, groups)."""
        text, _, sizes = _join_rows(words)
        sides = [flat(self._first(words)), flat(self._encode_second(words))]
        good = np.ones(len(words), bool)
        word = np.repeat(np.arange(len(words)), sizes)
        for (ids, counts), (_, _, length) in zip(sides, self._bytes):
            good &= np.bincount(np.repeat(np.arange(len(words)), counts), length[ids], len(words)) == sizes
        for (ids, counts), (data, start, length) in zip(sides, self._bytes):
            ids = ids[np.repeat(good, counts)]
            wrong = data[ragged_take(start[ids], length[ids])] != text[good[word]]
            good[word[good[word]][wrong]] = False
        a, b = (ids[np.repeat(good, counts)] for ids, counts in sides)
        counts_a, counts_b = (np.where(good, counts, 0) for _, counts in sides)
        end_a, end_b = np.cumsum(self._bytes[0][2][a]), np.cumsum(self._bytes[1][2][b])
        word_end = np.cumsum(np.where(good, sizes, 0))
        # between two neighbouring ends lies one link; both tokenizers end where words do
        ends = np.union1d(end_a, end_b)
        links = b[np.searchsorted(end_b, ends)].astype(np.uint64) << _SIDE | a[np.searchsorted(end_a, ends)].astype(np.uint64)
        group_end = np.intersect1d(end_a, end_b, assume_unique=True)
        per_word = lambda places: np.diff(np.searchsorted(places, np.concatenate([[0], word_end]), "right"))
        # groups as text: ids of one group and side are parted by commas, sides by |, and a group ends with ;
        group = np.concatenate([np.searchsorted(group_end, end_a), np.searchsorted(group_end, end_b)])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(2 * group + side, kind="stable")
        group, side, ids = group[order], side[order], np.concatenate([a, b])[order]
        data, start, length = self._digits
        written = data[ragged_take(start[ids], length[ids])].copy()
        sign = np.full(len(ids), ord(","), np.uint8)
        if len(ids):
            last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
            sign[last] = np.where(side[last] == 0, ord("|"), ord(";"))
        stops = np.cumsum(length[ids])
        written[stops - 1] = sign
        signs = np.concatenate([[0], stops])[np.cumsum(counts_a + counts_b)]
        facts = np.stack([good, counts_a, counts_b, per_word(group_end)], axis=1).astype(np.uint32)
        return [(links, per_word(ends)), (written, np.diff(np.concatenate([[0], signs]))),
                (facts.ravel(), np.full(len(words), 4))]


_LOADED: dict = {}


def _aligned_words(first: str, second: bytes) -> WordTable:
    """This worker's table of aligned words."""
    if (first, second) not in _LOADED:
        _LOADED.clear()
        _LOADED[first, second] = WordTable(WordAligner(first, second), (np.uint64, np.uint8, np.uint32), room=300_000)
    return _LOADED[first, second]


def _pack(values: np.ndarray) -> bytes:
    from zstandard import ZstdCompressor
    return ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(data: bytes, kind) -> np.ndarray:
    from zstandard import ZstdDecompressor
    return np.frombuffer(ZstdDecompressor().decompress(data), kind)


class _Block:
    """Documents of a task that are counted together."""

    def __init__(self):
        self.size, self.units = 0, 0
        self.ids, self.facts, self.groups = [], [], []
        self.words, self.sizes, self.keys, self.links, self.link_sizes = [], [], [], [], []

    def add(self, ids: pa.Array, data: np.ndarray, offsets: np.ndarray, table: WordTable, digest: bool) -> None:
        """``data`` holds the texts, each behind a blank; an empty one has no bytes."""
        self.size += len(data)
        self.ids.append(ids)
        starts = word_starts(data, offsets)
        row = table.look_up(data, starts, np.append(starts[1:], len(data))) if len(data) else np.zeros(0, np.int64)
        first = np.searchsorted(starts, offsets)
        facts = table.rows(2, row).reshape(-1, 4).astype(np.int64)
        wrong = np.concatenate([[0], np.cumsum(facts[:, 0] == 0)])
        covered = wrong[first[1:]] == wrong[first[:-1]]
        sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(facts[:, 1:], axis=0)])
        self.facts.append((sums[first[1:]] - sums[first[:-1]]) * covered[:, None])
        stops = np.concatenate([[0], np.cumsum(table.sizes[1][row])])[first]
        text = table.rows(1, row).tobytes()
        for a, b, good in zip(stops[:-1].tolist(), stops[1:].tolist(), covered.tolist()):
            groups = text[a:b - 1] if good and b > a else b""
            self.groups.append((sha256(groups).hexdigest() if groups else "") if digest else groups.decode())
        counted = row[np.repeat(covered, np.diff(first))]
        known, place = np.unique(counted, return_inverse=True)
        self.words.append(place + self.units)
        self.sizes.append(np.where(covered, np.diff(first), 0))
        self.keys.append(table.keys[known])
        self.links.append(table.rows(0, known))
        self.link_sizes.append(table.sizes[0][known])
        self.units += len(known)

    def row(self, number: int, digits: int) -> dict:
        """The block as a row: its documents, their words as lists of pairs, and the runs of its records."""
        _, first, inverse = np.unique(np.concatenate(self.keys), return_index=True, return_inverse=True)
        words = inverse[np.concatenate(self.words)] if self.units else np.zeros(0, np.int64)
        sizes = np.concatenate(self.link_sizes)
        links = np.concatenate(self.links)[ragged_take((np.cumsum(sizes) - sizes)[first], sizes[first])]
        sizes = sizes[first]
        digit = (links >> _SIDE) % np.uint64(digits)
        # digit (15 bits), rest of the second id (17 bits), first id
        codes, pair = np.unique(digit << np.uint64(49) | (links >> _SIDE) // np.uint64(digits) << _SIDE
                                | links & np.uint64(2**32 - 1), return_inverse=True)
        times = np.bincount(pair, np.repeat(np.bincount(words, minlength=len(sizes)), sizes), len(codes)).astype(np.uint64)
        digit = (codes >> np.uint64(49)).astype(np.int64)
        borders = np.flatnonzero(np.diff(digit, prepend=-1, append=digits + 1))
        runs = [{"digit": int(digit[a]), "run": [
            _pack(np.stack([codes[k:min(k + CHUNK, b)], times[k:min(k + CHUNK, b)]])) for k in range(a, b, CHUNK)]}
            for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
        facts = np.concatenate(self.facts)
        return {"block": number, "facts": _pack(np.column_stack([facts, np.concatenate(self.sizes)])), "groups": self.groups,
                "words": _pack(words.astype(np.uint32)), "pairs": _pack(pair.astype(np.uint32)),
                "pair_sizes": _pack(sizes.astype(np.uint32)), "runs": runs}


_RUN = pa.list_(pa.struct([("digit", pa.int32()), ("run", pa.list_(pa.binary()))]))
_BLOCK = [("block", pa.int64()), ("facts", pa.binary()), ("groups", pa.list_(pa.string())), ("words", pa.binary()),
          ("pairs", pa.binary()), ("pair_sizes", pa.binary()), ("runs", _RUN)]
_BLOCK_SQL = ("block long, facts binary, groups array<string>, words binary, pairs binary, pair_sizes binary, "
              "runs array<struct<digit: int, run: array<binary>>>")


def _records(run: list[bytes], source: int) -> Iterator[tuple[int, int, int]]:
    """(pair, source, links) of one sorted run, unpacked a chunk at a time."""
    for chunk in run:
        codes, times = _unpack(chunk, np.uint64).reshape(2, -1)
        yield from zip(codes.tolist(), (source for _ in codes), times.tolist())


def merged_counts(runs: list[list[bytes]]) -> list[tuple[array, bytearray]]:
    """For each run, in its own order: the count of each pair over all runs, and whether no other of its second id has more."""
    back = [(array("Q"), bytearray()) for _ in runs]
    records = merge(*(_records(run, source) for source, run in enumerate(runs)), key=itemgetter(0))
    for _, of_id in groupby(records, lambda r: r[0] >> 32):
        pairs = []
        for _, of_pair in groupby(of_id, itemgetter(0)):
            found = list(of_pair)
            pairs.append((sum(r[2] for r in found), [r[1] for r in found]))
        most = max(total for total, _ in pairs)
        for total, sources in pairs:
            for source in sources:
                back[source][0].append(total)
                back[source][1].append(total == most)
    return back


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of each digit; rows (digit, block, run) are sorted by digit."""
    def settle(digit, blocks, runs):
        back = merged_counts(runs)
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int64()), pa.array([digit] * len(blocks), pa.int32()),
             pa.array([_pack(np.frombuffer(c, np.uint64)) for c, _ in back], pa.binary()),
             pa.array([_pack(np.frombuffer(b, np.uint8)) for _, b in back], pa.binary())],
            names=["block", "digit", "counts", "best"])

    digit, blocks, runs = None, [], []
    for batch in batches:
        for d, block, run in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if d != digit and runs:
                yield settle(digit, blocks, runs)
                blocks, runs = [], []
            digit = d
            blocks.append(block)
            runs.append(run)
    if runs:
        yield settle(digit, blocks, runs)


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, digest: bool = False,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    ``first_file`` is a byte-level BPE file of the ``tokenizers`` library (A),
    ``second_file`` a model of ``sentencepiece`` (B).  Texts are read behind one
    blank.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2``, or is the SHA-256 of
    that with ``digest``.  ``count_sum`` adds up the corpus-wide counts of the
    document's links, and ``n_best`` counts those whose pair is the most frequent
    of its B id, ties included.  A null or empty text, or one whose bytes either
    tokenizer changes, has no tokens: zeros and an empty string, and its links
    count nowhere.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    first = read_definition(first_file)
    with open(second_file, "rb") as file:
        second = file.read()
    digits = min(max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1 << 15)
    data = docs[text].cast("string")
    shaped = docs.select(docs[doc_id].alias("id"), F.when(F.length(data) > 0, F.concat(F.lit(" "), data)).alias("text"))
    kind = shaped.schema["id"].dataType.simpleString()

    def blocks(batches):
        table, block, number = _aligned_words(first, second), _Block(), TaskContext.get().partitionId() << 32

        def close():
            row = pa.RecordBatch.from_pylist([block.row(number, digits)], schema=pa.schema(_BLOCK))
            ids = pa.concat_arrays(block.ids)
            return row.append_column("ids", pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids))

        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            block.add(rows.column(0), data, offsets, table, digest)
            if block.size >= BLOCK_BYTES:
                yield close()
                block, number = _Block(), number + 1
        if block.ids:
            yield close()

    def contribute(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, facts, groups, words, pairs, pair_sizes, back = (row.column(k)[0] for k in range(7))
                n_a, n_b, n_groups, n_words = _unpack(facts.as_py(), np.int64).reshape(-1, 4).T
                back = sorted(back.as_py() or [], key=itemgetter("digit"))
                pairs, sizes = _unpack(pairs.as_py(), np.uint32), _unpack(pair_sizes.as_py(), np.uint32).astype(np.int64)
                words = _unpack(words.as_py(), np.uint32)
                sums = []
                for column, type_ in (("counts", np.uint64), ("best", np.uint8)):
                    of_pair = np.concatenate([np.zeros(0, np.int64), *(_unpack(x[column], type_) for x in back)]).astype(np.int64)
                    of_word = np.diff(np.concatenate([[0], np.cumsum(of_pair[pairs])])[np.concatenate([[0], np.cumsum(sizes)])])
                    so_far = np.concatenate([[0], np.cumsum(of_word[words])])
                    sums.append(np.diff(so_far[np.concatenate([[0], np.cumsum(n_words)])]))
                columns = [n_a, n_b, n_groups, n_a + n_b - n_groups, sums[1], sums[0]]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, *map(pa.array, columns), groups.values],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    folder = run_folder(spark, "alignment")
    shaped.mapInArrow(blocks, f"{_BLOCK_SQL}, ids array<{kind}>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    runs = stored.select("block", F.explode("runs").alias("r")).select("r.digit", "block", "r.run")
    counted = (runs.repartition(digits, "digit").sortWithinPartitions("digit")
               .mapInArrow(_count, "block long, digit int, counts binary, best binary"))
    back = counted.groupBy("block").agg(F.collect_list(F.struct("digit", "counts", "best")).alias("back"))
    return (stored.join(back, "block", "left")
            .select("ids", "facts", "groups", "words", "pairs", "pair_sizes", "back")
            .mapInArrow(contribute, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                    "count_sum long, groups string"))
