"""Token ids of whole texts through tokenizer libraries, which see each different word once.

Every tokenizer used here cuts before a single blank or line break that stands
between two words, so a text can be cut there and each word encoded on its own:
the ids of the words, joined, are exactly the ids of the whole text.  Words are
found and hashed in numpy, a slice of texts at a time.  A worker remembers the
ids of words that keep coming, in flat arrays of bounded size, and hands all
others of a slice to the library in one call.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from somnus.llm.text import RangeHash, WHITE_SPACE, byte_class, text_slices

KEPT_WORDS = 600_000
_SPACE = byte_class(WHITE_SPACE)
_BREAK = byte_class(b" \n")
_MARK = byte_class(b".,")
_LETTER = byte_class(bytes([*range(65, 91), *range(97, 123)]))
_LEADS = byte_class(b"\xc2\xe1\xe2\xe3")  # first bytes of the white space outside ASCII
_WIDE_SPACE = [c.encode() for c in "\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))]


def ragged_take(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of many ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def word_starts(data: np.ndarray, offsets: np.ndarray, marks: bool = False) -> np.ndarray:
    """Where texts can be cut: at their beginning, and before a lone blank or line break between words.

    With ``marks``, also before a full stop or comma that follows a letter; this
    is for tokenizers whose patterns part letters from signs.
    """
    space = _SPACE[data]
    leads = np.flatnonzero(_LEADS[data])
    if len(leads):
        after = np.concatenate([data, np.zeros(2, np.uint8)])
        for character in _WIDE_SPACE:
            at = leads[data[leads] == character[0]]
            for k, byte in enumerate(character[1:], 1):
                at = at[after[at + k] == byte]
            for k in range(len(character)):
                space[at + k] = True
    cut = np.zeros(len(data), bool)
    cut[1:-1] = _BREAK[data[1:-1]] & ~space[:-2] & ~space[2:]
    filled = offsets[1:] > offsets[:-1]
    cut[offsets[1:][filled] - 1] = False  # a blank that ends its text stays with its word
    if marks:
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[offsets[:-1][filled]] = True
    return np.flatnonzero(cut)


class WordTable:
    """What ``compute`` gives for words: rows of whole numbers, one table of rows for each of ``kinds``.

    Words are known by a 64-bit hash.  When the table is full, the half that was
    needed least leaves it, and the counts of the others are halved.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[tuple[np.ndarray, np.ndarray]]], kinds: tuple = (np.uint32,),
                 room: int = KEPT_WORDS):
        self._compute, self._room = compute, room
        self.keys, self._uses = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts = [np.zeros(0, np.int64) for _ in kinds]
        self.sizes = [np.zeros(0, np.int64) for _ in kinds]
        self.values = [np.zeros(0, kind) for kind in kinds]

    def look_up(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The row of each word; rows are valid until the next call."""
        if len(self.keys) > self._room:
            self._forget()
        hashes, first, inverse, times = np.unique(RangeHash(data, seed=8).of(starts, stops), return_index=True,
                                                  return_inverse=True, return_counts=True)
        place = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            at = first[new]
            found = self._compute([data[a:b].tobytes() for a, b in zip(starts[at].tolist(), stops[at].tolist())])
            order = np.argsort(np.concatenate([self.keys, hashes[new]]), kind="stable")
            self.keys = np.concatenate([self.keys, hashes[new]])[order]
            self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])[order]
            for k, (values, sizes) in enumerate(found):
                begins = len(self.values[k]) + np.cumsum(sizes) - sizes
                self.starts[k] = np.concatenate([self.starts[k], begins])[order]
                self.sizes[k] = np.concatenate([self.sizes[k], sizes])[order]
                self.values[k] = np.concatenate([self.values[k], values])
            place = np.searchsorted(self.keys, hashes)
        self._uses[place] += times
        return place[inverse]

    def _forget(self) -> None:
        keep = np.sort(np.argsort(self._uses, kind="stable")[len(self._uses) - self._room // 2:])
        self.keys, self._uses = self.keys[keep], self._uses[keep] // 2
        for k in range(len(self.values)):
            sizes = self.sizes[k][keep]
            self.values[k] = self.values[k][ragged_take(self.starts[k][keep], sizes)]
            self.sizes[k], self.starts[k] = sizes, np.cumsum(sizes) - sizes

    def rows(self, kind: int, row: np.ndarray) -> np.ndarray:
        """The values of many rows, joined."""
        return self.values[kind][ragged_take(self.starts[kind][row], self.sizes[kind][row])]


def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(all values, how many each row has)."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.uint32, int(sizes.sum())), sizes


class _Spelling(dict):
    """Characters as the tokenizer's byte alphabet writes them, for str.translate."""

    def __init__(self, pre_tokenizer):
        self._pre = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self._pre.pre_tokenize_str(chr(code)))
        return self[code]


def library_encoder(definition: str) -> Callable[[list[bytes]], list[list[int]]]:
    """Encodes words by the ``tokenizers`` library; the strings of special tokens are ordinary text.

    A blank and letters are one part of any pattern, so they go straight to the
    BPE model, which takes half the time.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    library.no_padding()
    library.no_truncation()
    normal = library.normalizer.normalize_str if library.normalizer else str
    spelling, split = _Spelling(library.pre_tokenizer), library.model.tokenize
    blank = "".join(part for part, _ in library.pre_tokenizer.pre_tokenize_str(" a"))[:-1]

    def encode(words):
        ids, others = [], []
        for word in words:
            text = word.decode()
            letters = normal(text[1:]) if text[0] == " " and text[1:].isalpha() else ""
            if letters.isalpha():  # normal forms can hold marks
                letters = letters if letters.isascii() else letters.translate(spelling)
                ids.append([token.id for token in split(blank + letters)])
            else:
                others.append((len(ids), text))
                ids.append([])
        found = library.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        for (at, _), encoding in zip(others, found):
            ids[at] = encoding.ids
        return ids

    return encode


class WordTokenizer:
    """Encodes slices of texts to 32-bit ids, without special tokens."""

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        encode = library_encoder(definition)
        self._table = WordTable(lambda words: [flat(encode(words))], room=kept_words)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets with one more entry than texts)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = word_starts(data, offsets, marks=True)
        row = self._table.look_up(data, starts, np.append(starts[1:], len(data)))
        stops = np.concatenate([[0], np.cumsum(self._table.sizes[0][row])])
        return self._table.rows(0, row), stops[np.searchsorted(starts, offsets)]


_LOADED: dict[str, WordTokenizer] = {}


def tokenizer_of(definition: str) -> WordTokenizer:
    """This worker's tokenizer for a definition; what it remembers outlives a task."""
    if definition not in _LOADED:
        _LOADED.clear()  # one at a time
        _LOADED[definition] = WordTokenizer(definition)
    return _LOADED[definition]


def read_definition(path: str) -> str:
    """The text of a tokenizer file; tasks get it with their code and need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_batches(batches: Iterator[pa.RecordBatch], definition: str, column: int = -1,
                    end_id: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, ids, offsets) of slices of a few megabytes of text; null texts are empty.

    With ``end_id``, every text gets this id after its own.
    """
    tokenizer = tokenizer_of(definition)
    for rows, data, offsets in text_slices(batches, column):
        ids, stops = tokenizer.encode(data, offsets)
        if end_id is not None:
            ids = np.insert(ids, stops[1:], np.uint32(end_id))
            stops = stops + np.arange(len(stops))
        yield rows, ids, stops
