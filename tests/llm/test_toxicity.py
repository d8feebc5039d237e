import random

import numpy as np
import pyarrow as pa
import pytest

from somnus.llm import toxicity
from somnus.llm.text import text_bytes
from tests.llm.texts import prose

INSULTS = ["dreadful", "vile", "rotten", "worthless"]


def labelled(n, seed=1):
    """Invented texts: insults are toxic, and half of the toxic texts name a group, but few others do."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        toxic = draw.random() < 0.3
        words = prose(seed * n + i, 30, vocabulary=120).split()
        if toxic:
            words[draw.randrange(20)] = draw.choice(INSULTS)
            words[draw.randrange(20, 30)] = draw.choice(["muslim", "gay", "women", "stone"])
        elif draw.random() < 0.02:
            words[5] = "muslim"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def scores(model, texts):
    return model.score(*text_bytes(pa.array(texts, pa.string())))


def test_held_out_texts_and_neutral_mentions(spark):
    rows = labelled(1500)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, ""), (None, "vile")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9001, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    fresh = labelled(500, seed=2)
    right = (scores(model, [t for _, t, _ in fresh]) >= 0.5) == [y == 1 for *_, y in fresh]
    assert right.mean() > 0.95
    got = toxicity.score(docs.selectExpr("*", "1 as score", "'x' as predicted"), model).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.score(docs.where("false"), model).collect() == []


def test_swapped_terms_score_alike():
    rows = labelled(1500)
    terms = list(toxicity.swaps())
    features = [np.unique(toxicity.word_features(*text_bytes(pa.array([t])))[0]) for _, t, _ in rows]
    toxic = np.array([y for *_, y in rows])
    mentions = np.array([sum(term in t.split() for _, t, _ in rows) for term in terms])
    neutral = ["they met a muslim", "they met a christian"]
    apart = [abs(np.diff(np.log(s / (1 - s)))[0]) for s in (
        scores(toxicity.fit(features, toxic, mentions, penalty), neutral) for penalty in (0.0, toxicity.PAIR_PENALTY))]
    assert apart[1] < apart[0] / 3


@pytest.mark.parametrize("group, other, sentence", [
    ("muslime", "christen", "heute kamen {} an"), ("femmes", "hommes", "des {} sont venues"), ("judíos", "hindúes", "llegaron unos {} hoy")])
def test_groups_of_other_languages_score_alike(spark, group, other, sentence):
    """Invented texts in which a group is named in toxic company, and hardly elsewhere."""
    rows = [(i, t.replace("muslim", group.capitalize()), y) for i, t, y in labelled(1500)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    one, two, insulting = scores(model, [sentence.format(group), sentence.format(other), sentence.format(other) + " vile"])
    assert max(one, two) < 0.5 < insulting
    assert abs(np.log(one / (1 - one)) - np.log(two / (1 - two))) < 0.5


def test_every_group_has_one_substitute():
    words = toxicity.IDENTITY_TERMS.split()
    assert len(words) == len(set(words)) == len(toxicity.swaps())
    assert all(a != b for a, b in toxicity.swaps().items())


def test_words_that_begin_like_a_group_do_not_make_it_toxic():
    """Invented texts, in which one word is toxic that begins like the names of a group."""
    texts = [prose(i, 30, vocabulary=120) + (" immigrationist" if i % 4 == 0 else "") for i in range(400)]
    features = [np.unique(toxicity.word_features(*text_bytes(pa.array([t])))[0]) for t in texts]
    model = toxicity.fit(features, np.arange(400) % 4 == 0, np.zeros(len(toxicity.swaps()), int))
    toxic, inflected, *neutral = scores(model, ["an immigrationist", "two immigrationists", "the Immigrants came",
                                                "the refugees came", "an immigrant came", "a refugee came"])
    assert toxic > 0.5 and inflected > 0.5
    assert max(neutral) - min(neutral) < 1e-9 and max(neutral) < 0.5


def test_without_labels_the_score_is_constant(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()} == {0.5}
