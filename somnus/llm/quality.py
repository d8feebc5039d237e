"""Quality rules whose cutoffs are proven on labelled documents.

Every text is measured; a rule rejects a document when a measure passes the
cutoff of the document's language.  Cutoffs aren't chosen by hand: good labelled
documents of each language serve as a holdout, and cutoffs are taken only if an
exact binomial test shows that all rules together reject few good documents.
Cutoffs are added in one fixed order, from the loosest on, up to the first that
fails, which needs no correction; the error level is divided among languages.
Where good documents of a language often pass one rule, that rule would stop all
others, so the order is also tried without each rule, for a part of the level.
A language with too few labels keeps every document that the base rules keep.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from somnus.llm.text import NOT_SPACE, RangeHash, append_columns, byte_class, mix, per_text, runs

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Rules and their cutoffs, strictest first; a measure above the cutoff rejects.
SHARES = [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
RULES = {"symbol_share": SHARES, "repeat_share": SHARES, "dup_line_share": SHARES, "capital_share": SHARES,
         "exclamation_share": SHARES, "mean_word_chars": [8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0]}
#: About what ordinary prose shows; the further a cutoff lies above it, the looser it is.
ORDINARY = {"symbol_share": 0.01, "repeat_share": 0.1, "dup_line_share": 0.1, "capital_share": 0.03,
            "exclamation_share": 0.01, "mean_word_chars": 5.0}
#: (rule, cutoff) in the order in which they are added, loosest first.
ORDER = sorted(((rule, c) for rule, cutoffs in RULES.items() for c in cutoffs), key=lambda s: -s[1] / ORDINARY[s[0]])
MEASURES = StructType([StructField(n, LongType()) for n in COUNTS] + [StructField(n, DoubleType()) for n in RULES])

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FALSE_REJECTION = 0.02  # of good documents of a language, over all rules together
ERROR_LEVEL = 0.05      # chance that any language exceeds it

_SYMBOLS, _CAPITALS, _LETTERS = byte_class(b"#*$%&|<>"), byte_class(bytes(range(65, 91))), byte_class(
    bytes([*range(65, 91), *range(97, 123)]))
_POINTS = byte_class(bytes(range(0x80, 0xC0)), inverse=True)  # bytes that begin a code point


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The measures of each text, in the order of ``MEASURES``.

    Words are runs of anything but ASCII white space.  Repeated words lie in a
    window of three words that occurs twice or more in the text; repeated lines
    hold a word and equal an earlier line.
    """
    texts = np.arange(len(offsets) - 1)

    def count(table):
        return per_text(np.flatnonzero(table[data]), offsets)

    inside = NOT_SPACE[data]
    starts, stops = runs(data, offsets, inside)
    n_words = per_text(starts, offsets)
    if not len(starts):
        return [np.zeros(len(texts), np.int64)] * len(COUNTS) + [np.zeros(len(texts))] * len(RULES)
    hashed = RangeHash(data)
    salt = mix(texts.astype(np.uint64) + np.uint64(7))

    breaks = np.flatnonzero(data == 10)
    of_line = np.repeat(texts, per_text(breaks, offsets) + 1)
    begin, end = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(offsets[1:], breaks))
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    lines = hashed.of(begin[worded], end[worded]) ^ salt[of_line[worded]]
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(of_line[worded], minlength=len(texts))
    n_dup_lines = n_lines - np.bincount(of_line[worded][first], minlength=len(texts))

    words, of_word = hashed.of(starts, stops), np.repeat(texts, n_words)
    repeated = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        whole = of_word[2:] == of_word[:-2]
        windows = mix(mix(words[:-2]) + np.uint64(3) * mix(words[1:-1] + np.uint64(1)) + np.uint64(5) * words[2:])
        windows = (windows ^ salt[of_word[:-2]])[whole]
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        again = np.zeros(len(windows), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at = np.flatnonzero(whole)[again]
        repeated[at] = repeated[at + 1] = repeated[at + 2] = True
    n_repeat = np.bincount(of_word[repeated[:-2]], minlength=len(texts))

    word_chars = per_text(np.flatnonzero(inside & _POINTS[data]), offsets)
    n_symbols = count(_SYMBOLS)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat,
            _shares(n_symbols, n_words), _shares(n_repeat, n_words), _shares(n_dup_lines, n_lines),
            _shares(count(_CAPITALS), count(_LETTERS)), _shares(per_text(np.flatnonzero(data == 33), offsets), n_words),
            _shares(word_chars, n_words)]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and the measures of its text."""
    return append_columns(docs, text, MEASURES, measure)


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def stratum(lang: Column) -> Column:
    """The two-letter language code; anything else is one stratum, so there are at most 677."""
    code = F.lower(F.trim(lang))
    return F.when(code.rlike("^[a-z]{2}$"), code).otherwise(F.lit("other"))


def may_reject(rejected: int, good: int, share: float, level: float) -> bool:
    """Exact test: would ``rejected`` of ``good`` or fewer be unlikely (``level``) if ``share`` were rejected?"""
    log = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
           + k * math.log(share) + (good - k) * math.log1p(-share) for k in range(rejected + 1)]
    top = max(log)
    return top + math.log(sum(math.exp(x - top) for x in log)) <= math.log(level)


def calibrate(good: DataFrame, false_rejection: float = FALSE_REJECTION,
              error_level: float = ERROR_LEVEL) -> dict[str, dict[str, float]]:
    """Cutoffs by language and rule, from the measures and ``stratum`` of good documents.

    Only counts leave the tasks: for each language, how many good documents each
    step of ``ORDER`` is the first to reject, with all rules and without each.
    Of the sets of cutoffs that are proven, the one with the most steps is taken.
    """
    first = {rule: F.coalesce(*[F.when(F.col(rule) > c, i) for i, (r, c) in enumerate(ORDER) if r == rule],
                              F.lit(len(ORDER))) for rule in RULES}
    tried = [F.struct(F.lit(without).alias("without"), F.least(*[f for r, f in first.items() if r != without]).alias("step"))
             for without in ["", *RULES]]
    rows = (good.select("stratum", F.explode(F.array(*tried)).alias("t"))
            .groupBy("stratum", "t.without", "t.step").count().collect())
    counts: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for row in rows:
        counts[row["stratum"]][row["without"]][row["step"]] += row["count"]
    cutoffs: dict[str, dict[str, float]] = {}
    for language, sets in sorted(counts.items()):
        most = 0
        for without in ["", *RULES]:
            level = error_level / len(counts) / (2 * len(RULES) if without else 2)
            total, rejected, steps, taken = sum(sets[without].values()), 0, 0, {}
            for i, (rule, cutoff) in enumerate(ORDER):
                if rule == without:
                    continue
                rejected += sets[without][i]
                if not may_reject(rejected, total, false_rejection, level):
                    break
                steps, taken[rule] = steps + 1, cutoff
            if steps > most:
                most, cutoffs[language] = steps, taken
    return cutoffs


def verdict(cutoffs: dict[str, dict[str, float]], language: Column) -> Column:
    """True if the base rules and all cutoffs of the document's language keep it."""
    bad = base_failed()
    for rule in RULES:
        limits = [x for code, found in cutoffs.items() if rule in found for x in (F.lit(code), F.lit(found[rule]))]
        if limits:
            bad = bad | F.coalesce(F.col(rule) > F.create_map(*limits)[language], F.lit(False))
    return ~bad


def good_holdout(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures (with ``doc_id``) of the documents labelled good that the base rules keep."""
    good = labels.where(labels["quality"] == 1).select(labels["doc_id"].alias("good_id")).distinct()
    return measures.where(~base_failed()).join(good, F.col("doc_id") == F.col("good_id"), "left_semi")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, the measures, base_failed, kept) of every document; texts are read once.

    A null text has no words and fails.  A null or odd language belongs to the
    stratum of other languages.  Repeated rows are judged alike, each for itself.
    """
    measures = (measured(docs).select("row.doc_id", stratum(F.col("row.lang")).alias("stratum"), *MEASURES.names)
                .checkpoint())
    cutoffs = calibrate(good_holdout(measures, labels))
    return measures.select("doc_id", *MEASURES.names, base_failed().alias("base_failed"),
                           verdict(cutoffs, F.col("stratum")).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that all rules keep, with their own columns; no text is shuffled."""
    shaped = measured(docs)
    measures = shaped.select("row.doc_id", stratum(F.col("row.lang")).alias("stratum"), *MEASURES.names)
    cutoffs = calibrate(good_holdout(measures, labels))
    return shaped.where(verdict(cutoffs, stratum(F.col("row.lang")))).select("row.*")
