import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from somnus.llm import decontamination, repeats, simhash
from tests.llm.texts import ODD, prose


def covered(texts, length):
    """Bytes covered by strings of ``length`` bytes that occur twice or more."""
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    marks = []
    for t in texts:
        marked = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                marked[i:i + length] = True
        marks.append(marked)
    return marks


def test_backward_expansion_finds_shared_windows():
    draw = random.Random(4)
    for length in (3, 8, 20):
        for letters in ("ab", "abcdefgh\0"):
            for _ in range(15):
                pieces = ["".join(draw.choices(letters, k=draw.randint(length, 60))).encode() for _ in range(draw.randint(1, 6))]
                pieces.append(pieces[0][-length - 3:] + b"ab")
                pieces = list(dict.fromkeys(pieces))
                count = Counter(p[i:i + length] for p in pieces for i in range(len(p) - length + 1))
                got = repeats.repeated_windows(pieces, np.ones(len(pieces)), length)
                assert [g.tolist() for g in got] == [[count[p[i:i + length]] > 1 for i in range(len(p) - length + 1)]
                                                     for p in pieces]


@pytest.mark.parametrize("dense_bytes", [repeats.DENSE_BYTES, 0])
def test_repeats_by_brute_force(spark, dense_bytes):
    shared, length = prose(100, 40), 60
    texts = ODD + [prose(i, 60) for i in range(25)]
    texts += [prose(30 + i, 5 + i) + shared[i:] + prose(60 + i, 9) for i in range(12)]
    texts += [texts[25], shared, shared, "ab" * 200, "Is it so " * 9 + prose(77, 30), "é" * 90, "x" * 59, "x" * 60]
    texts += [texts[30][:i * 9] + "#" + texts[30][i * 9:] for i in range(12)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr(
        "*", "text as kept", "1 as anchor").repartition(4)
    got = {r["doc"]["doc_id"]: r for r in repeats.cut_repeats(docs, length, dense_bytes=dense_bytes).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (t, marked) in enumerate(zip(data, covered(data, length))):
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], marked.view(np.int8)])) == 1))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(t), marked.sum(), spans)
        assert got[i]["changed_text"] == (bytes(got[i]["kept"]).decode(errors="ignore") if spans else None)
        assert bytes(got[i]["kept"]) == np.frombuffer(t, np.uint8)[~marked].tobytes()
    assert repeats.cut_repeats(docs.where("false"), length).collect() == []


def test_repeated_rows_are_copies(spark):
    docs = spark.createDataFrame([(None, prose(1, 50)), (None, prose(1, 50)), (3, prose(2, 50))], "doc_id long, text string")
    got = repeats.cut_repeats(docs, 50).collect()
    assert sorted(len(r["kept"]) for r in got) == [0, 0, len(prose(2, 50).encode())]


def plain_fingerprint(text, shingle):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    grams = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_by_brute_force(spark):
    texts = ODD + [prose(i, 3 * i) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in simhash.fingerprints(docs, 4).collect():
        assert r["print"] % 2**64 == plain_fingerprint(texts[r["doc_id"]], 4)
        assert r["print"] % 2**64 == 0 or texts[r["doc_id"]].split()


def groups(prints, radius):
    """Smallest member of each print's group, by comparing all pairs."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def around(seed, centres, each, flips):
    draw = random.Random(seed)
    found = set()
    for _ in range(centres):
        centre = draw.getrandbits(64)
        found |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, flips))) for _ in range(each)}
    return sorted(found)


def test_keys_of_large_corpora_are_wide_and_miss_no_pair():
    draw = random.Random(3)
    for count, radius in [(100, 4), (10 ** 9, 4), (5 * 10 ** 10, 4), (10 ** 10, 2)]:
        masks = simhash.band_masks(count, radius)
        assert sum(count / 2 ** m.bit_count() for m in masks) / len(masks) <= 2 * simhash.BUCKET
        for _ in range(2000):
            differing = sum(1 << b for b in draw.sample(range(64), radius))
            assert any(m & differing == 0 for m in masks)


@pytest.mark.parametrize("radius, tile, size", [(4, 4096, 0), (4, 16, 0), (1, 4096, 0), (7, 32, 0), (4, 16, 5 * 10 ** 10)])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, radius, tile, size):
    masks = simhash.band_masks  # keys as for a corpus of that size
    monkeypatch.setattr(simhash, "band_masks", lambda count, *others: masks(max(count, size), *others))
    prints = around(radius, 12, 14, radius + 1) + around(9, 80, 1, 0) + [0, 2**64 - 1, 1]
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "print long").repartition(3)
    found = simhash.links(rows, radius, tile).collect()
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= radius for r in found)
    label = {p: p for p in prints}
    while True:
        before = dict(label)
        for r in found:
            a, b = r["a"] % 2**64, r["b"] % 2**64
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    assert label == groups(prints, radius)


def test_one_document_of_each_group_stays(spark):
    body = prose(5, 300)
    texts = [body, body, body + " more", None, "", prose(6, 80), "short text", "short text"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "no id at all"), (None, "no id at all"), (None, body)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as print", "2 as component")
    found = simhash.near_duplicates(docs, 4, 4).collect()
    assert len(found) == len(rows)
    want = groups([plain_fingerprint(t, 4) for _, t in rows], 4)
    smallest = {}
    for i, t in rows:
        root = want[plain_fingerprint(t, 4)]
        smallest[root] = min((x for x in (smallest.get(root), i) if x is not None), default=None)
    text_of = dict(rows[:8])
    for r in found:
        if r["doc_id"] is not None:
            assert r["component_id"] == smallest[want[plain_fingerprint(text_of[r["doc_id"]], 4)]]
    kept = simhash.keep_one_of_each(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == sorted((i is None, i) for i in smallest.values())
    assert simhash.keep_one_of_each(docs.where("false"), 4, 4).collect() == []


def test_alignment_by_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        a, b = rng.integers(5, 9, 12).astype(np.uint64), rng.integers(5, 9, 7).astype(np.uint64)
        h = np.zeros((len(b) + 1, len(a) + 1), int)
        for i in range(1, len(b) + 1):
            for j in range(1, len(a) + 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[j - 1] == b[i - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontamination.align(a[None], b[None])[0] == h.max()


def test_leaks_are_found_though_edited(spark):
    draw = random.Random(8)
    items = {i: prose(200 + i, 15 + 3 * i, vocabulary=3000) for i in range(12)}
    docs, want = [(1000 + i, prose(i, 200, vocabulary=3000)) for i in range(40)], set()
    for i, text in items.items():
        words = text.split()
        for k in draw.sample(range(len(words)), len(words) // 8):
            words[k] = draw.choice(["", "other", words[k] + " added"])
        docs += [(i, prose(300 + i, 50) + " " + text.upper() + " " + prose(i, 40)), (100 + i, prose(i, 30) + " " + " ".join(words))]
        want |= {(i, i), (100 + i, i)}
    docs += [(500, None), (501, ""), (502, "two words")] + [(600 + i, items[3]) for i in range(300)]
    want |= {(600 + i, 3) for i in range(300)}
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, "two words"), (92, "")], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "7 as item_id", "8 as score").repartition(5)
    found = decontamination.leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    assert all(r["score"] == 1 for r in found if r["doc_id"] < 100)
    clean = decontamination.drop_leaked(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in docs.collect()} - {d for d, _ in want}
    assert decontamination.leaks(docs, benchmark.where("false")).collect() == []
    assert decontamination.leaks(docs.where("false"), benchmark).collect() == []
