import random

import numpy as np
import pytest

from somnus.llm import hyperminhash
from tests.llm.texts import ODD, prose


def plain(rows, size, percent):
    """{doc_id: (number of shingles, smallest id reachable)} by comparing all pairs."""
    sets = []
    for _, text in rows:
        data = (text or "").encode()
        words = bytes(b + 32 if 65 <= b <= 90 else b for b in data).split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[root(i)] = min(first.get(root(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), first[root(i)]) for i, (doc_id, _) in enumerate(rows)}


@pytest.mark.parametrize("tile", [2048, 8])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    draw = random.Random(2)
    texts = list(ODD)
    for seed in range(25):  # copies with more and more edits, around the limit of 0.8
        words = prose(seed, draw.choice([5, 8, 12, 40, 150, 400])).split()
        for copy in range(8):
            edited = list(words)
            for _ in range(draw.randrange(0, 1 + len(words) // 15 + copy // 4)):
                edited[draw.randrange(len(words))] = f"new{draw.random()}"
            texts.append("  ".join(edited).upper() if copy == 3 else " ".join(edited))
    shared = prose(99, 60)  # a passage that many texts hold
    texts += [f"{shared} {prose(200 + i, 25)}" for i in range(40)]
    order = list(range(len(texts)))
    draw.shuffle(order)
    rows = [(i, texts[k]) for i, k in enumerate(order)]
    monkeypatch.setattr(hyperminhash, "TILE", tile)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int").repartition(3)
    got = hyperminhash.near_duplicates(docs, 4, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain(rows, 4, 80)
    assert len(got) == len(rows) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_no_documents_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (4, None), (4, None), (5, "A B C D E"), (6, " ")],
                                 "doc_id long, text string")
    got = sorted(hyperminhash.near_duplicates(docs, 4, 80).collect(), key=str)
    assert got == [(4, 0, 4, True)] * 2 + [(5, 2, 5, True), (6, 0, 6, True)] + [(None, 2, 5, False)] * 2
    assert hyperminhash.near_duplicates(docs.where("false"), 4, 80).collect() == []


def test_bands_meet_and_estimates_hold():
    rng = np.random.default_rng(1)
    shared, pairs = 0, 400
    for k in range(pairs):
        union = rng.integers(0, 2**64, 10 * (1 + k % 60), dtype=np.uint64)
        cut = len(union) // 10
        a, b = np.sort(union[:-cut]), np.sort(union[cut:])  # alike by 0.8
        registers = hyperminhash.registers_of(np.concatenate([a, b]), np.array([len(a), len(b)]))
        keys = hyperminhash.band_keys(registers)
        shared += bool((keys[0] == keys[1]).any())
        assert hyperminhash.may_overlap(registers[:1], registers[1:], np.array([len(a)]), np.array([len(b)]), 80)[0]
        assert hyperminhash.overlap(a, b, 80) and not hyperminhash.overlap(a, b, 81)
    assert shared == pairs
