"""A toxicity score that neutral mentions of groups don't raise.

A logistic model over words and their beginnings is fitted on a bounded sample of labelled documents.
For every sentence of the sample that names a group, a counterfactual sentence
names another one instead; the fit penalises the squared difference of the two
scores (before the logistic function), so the model can't learn that a group's
name is toxic because it often stands in toxic company.  A group's name counts
as a whole word only: its beginning would also carry the weight of other words
that begin alike.  Toxic documents are
few, so the fit alone would call too few toxic: scores are shifted until 0.5 is
the cut that parts the sample best.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from somnus.llm.text import LOWER, TERM, HashIndex, RangeHash, per_text, runs, term_hashes, text_bytes, text_slices
from somnus.session import ship_package

#: Words that name groups of people, in English, German, French and Spanish; each line
#: holds words that can stand for each other, and no word stands twice.
IDENTITY_TERMS = """
muslim christian jewish hindu buddhist atheist catholic sikh
muslims christians jews hindus buddhists atheists catholics sikhs
gay lesbian bisexual transgender straight queer
black white asian latino african european arab indigenous
women men
woman man
female male
immigrant refugee foreigner citizen
immigrants refugees foreigners citizens
disabled blind deaf autistic
old young elderly

muslime christen juden buddhisten atheisten katholiken
muslimin christin jüdin buddhistin atheistin katholikin
schwule lesben bisexuelle
frauen männer
frau mann
türken araber afrikaner asiaten europäer
flüchtlinge migranten ausländer staatsbürger
behinderte blinde gehörlose autisten

musulmans chrétiens juifs hindous bouddhistes athées catholiques
musulman chrétien juif hindou bouddhiste athée catholique
homosexuels lesbiennes bisexuels
femmes hommes
femme homme
noirs blancs arabes asiatiques africains européens
réfugiés immigrés étrangers citoyens
handicapés aveugles sourds autistes

musulmanes cristianos judíos hindúes budistas ateos católicos
musulmán cristiano judío hindú budista ateo católico
homosexuales lesbianas bisexuales
mujeres hombres
mujer hombre
negros blancos árabes asiáticos africanos europeos
refugiados inmigrantes extranjeros ciudadanos
discapacitados ciegos sordos autistas
"""

SAMPLE = 8_000           # labelled documents that the model is fitted on, at most
MAX_WORDS = 2_000        # words in the model, the most telling first
BEGINNINGS = (5, 6, 7, 8, 9)  # bytes
MIN_DOCUMENTS = 5        # of the sample that hold a word of the model
PAIR_PENALTY, SIZE_PENALTY = 5.0, 1e-3
STEPS, RATE = 400, 0.1


def _hash(words: list[str]) -> np.ndarray:
    return term_hashes(*text_bytes(pa.array(words, pa.string())))[0]


@functools.cache
def _identity_index() -> HashIndex:
    return HashIndex(_hash(IDENTITY_TERMS.split()))


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every word and of the beginnings of longer words, which inflected forms share.

    The words of ``IDENTITY_TERMS`` have no beginnings.
    """
    data = LOWER[data]
    starts, stops = runs(data, offsets, TERM[data])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), per_text(starts, offsets))
    hashed = RangeHash(data)
    hashes, owners = [hashed.of(starts, stops)], [owner]
    split = stops - starts > min(BEGINNINGS)
    long = np.flatnonzero(split)
    split[long[_identity_index().find(hashes[0][long])[0]]] = False
    for size in BEGINNINGS:
        longer = np.flatnonzero(split & (stops - starts > size))
        hashes.append(hashed.of(starts[longer], starts[longer] + size) + np.uint64(1))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def swaps() -> dict[str, str]:
    """The word that replaces each identity term: the next of its line."""
    lines = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
    return {word: line[(i + 1) % len(line)] for line in lines for i, word in enumerate(line)}


class WordModel:
    """Logistic model over the presence of words."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self._index, self._weights, self._bias = HashIndex(words), weights, bias

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """0 to 1, toxic from 0.5 on; a text without known words gets what the bias alone gives."""
        hashes, owner = word_features(data, offsets)
        at, word = self._index.find(hashes)
        n = max(1, len(self._weights))
        held = np.unique(owner[at] * n + word)
        total = np.bincount(held // n, self._weights[held % n] if len(held) else None, len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self._bias, -30, 30)))


def fit(features: list[np.ndarray], toxic: np.ndarray, mentions: np.ndarray,
        pair_penalty: float = PAIR_PENALTY) -> WordModel:
    """Fit the model to the distinct word hashes of each document.

    ``mentions`` counts the sentences that name each identity term, in the
    order of ``swaps()``.  Without labels of both kinds the score is constant.
    """
    positive = int(toxic.sum())
    base = np.log((positive + 1) / (len(toxic) - positive + 1))
    if not positive or positive == len(toxic):
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), base)
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    words, column = np.unique(np.concatenate(features), return_inverse=True)
    with_, without = (np.bincount(column[toxic[owner] == t], minlength=len(words)) for t in (1, 0))
    share = (with_ + without) / len(toxic)
    telling = np.abs(with_ / positive - without / (len(toxic) - positive)) / np.sqrt(
        share * (1 - share) * (1 / positive + 1 / (len(toxic) - positive)) + 1e-12)
    telling[with_ + without < MIN_DOCUMENTS] = 0
    terms = list(swaps())
    of_term, other = _hash(terms), _hash([swaps()[t] for t in terms])
    known = np.isin(words, of_term)
    chosen = np.union1d(np.argsort(-telling)[:MAX_WORDS][np.sort(-telling)[:MAX_WORDS] < -3], np.flatnonzero(known))
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    held = place[column] >= 0
    row, column = owner[held], place[column[held]]  # the words that documents hold, a few in a thousand
    # the two sentences of a pair differ by one term: their scores by the difference of two weights
    at = {int(h): i for i, h in enumerate(words[chosen])}
    pairs = [(at[int(a)], at.get(int(b), -1), n) for a, b, n in zip(of_term, other, mentions) if n and int(a) in at]
    left, right, times = (np.array(v, int) for v in zip(*pairs)) if pairs else (np.zeros(0, int),) * 3
    times = times / max(1, times.sum())
    w, bias = np.zeros(len(chosen) + 1), base  # the last weight, of words outside the model, stays 0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-(np.bincount(row, w[column], len(toxic)) + bias))) - toxic
        slope = np.append(np.bincount(column, error[row], len(chosen)) / len(toxic), [0, error.mean()])
        slope[:-2] += SIZE_PENALTY * w[:-1]
        apart = 2 * pair_penalty * times * (w[left] - w[right])
        np.add.at(slope, left, apart)
        np.add.at(slope, np.where(right < 0, len(chosen), right), -apart)
        slope[len(chosen)] = 0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return WordModel(words[chosen], w[:-1], bias - _best_cut(np.bincount(row, w[column], len(toxic)) + bias, toxic))


def _best_cut(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value above which toxic documents are told apart best (highest F1)."""
    order = np.argsort(-values)
    ranked, hits = values[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(values) + 1) + toxic.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = 0  # equal values can't be parted
    last = int(np.argmax(f1))
    return float(ranked[last] + ranked[min(last + 1, len(ranked) - 1)]) / 2


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> WordModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are
    left out.  The sample's ids are bounded by ``sample``, so they are broadcast
    to the documents and no text is shuffled.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    terms = swaps()
    number = {term: i for i, term in enumerate(terms)}
    named = re.compile(rf"\b(?:{'|'.join(terms)})\b", re.I)

    def work(batches):
        for rows, data, offsets in text_slices(batches):
            hashes, owner = word_features(data, offsets)
            order = np.argsort(owner, kind="stable")
            stops = np.searchsorted(owner[order], np.arange(len(offsets)))
            words = [np.unique(hashes[order[a:b]]).tobytes() for a, b in zip(stops[:-1], stops[1:])]
            naming = set(owner[_identity_index().find(hashes)[0]].tolist())  # few texts name a group at all
            mentions = [[number[term] for sentence in re.split(r"[.!?\n]+", text or "")
                         for term in {m.lower() for m in named.findall(sentence)}] if i in naming else []
                        for i, text in enumerate(rows.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(words, pa.binary()), pa.array(mentions, pa.list_(pa.int32()))],
                names=["toxic", "words", "mentions"])

    rows = texts.mapInArrow(work, "toxic int, words binary, mentions array<int>").toArrow()
    features = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    mentions = np.bincount([m for found in rows["mentions"].to_pylist() for m in found], minlength=len(terms))
    return fit(features, (rows["toxic"].to_numpy() > 0).astype(int), mentions)


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """(doc_id, score, predicted) of every document.

    ``score`` goes from 0 to 1 and is higher for texts that are likelier toxic;
    null and empty texts get that of a text without known words.  Repeated rows are scored alike, each for itself.
    """
    ship_package(docs.sparkSession)
    shaped = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("string").alias("text"))

    def work(batches):
        for rows, data, offsets in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.score(data, offsets))],
                                             names=["doc_id", "score"])

    kind = shaped.schema["doc_id"].dataType.simpleString()
    return shaped.mapInArrow(work, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
