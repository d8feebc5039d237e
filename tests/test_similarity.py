"""MinHash near-duplicate pairs against an all-pairs brute force."""

import random

from somnus.operators.similarity import near_duplicate_pairs

WORDS = ("patient reports snoring daytime fatigue mask leak pressure titration adherence "
         "nightly apnea review follow plan continue sleep study oxygen partner noted").split()


def shingles(text, k=5):
    words = text.lower().split()
    if len(words) < k:
        return {" ".join(words)}
    return {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}


def brute_force(notes, threshold):
    out = {}
    items = sorted(notes.items())
    for i, (a, ta) in enumerate(items):
        for b, tb in items[i + 1:]:
            sa, sb = shingles(ta), shingles(tb)
            sim = len(sa & sb) / len(sa | sb)
            if sim >= threshold:
                out[(a, b)] = sim
    return out


def test_near_duplicates_against_all_pairs(spark):
    # note texts are made up for the test
    rnd = random.Random(11)
    notes = {}
    for i in range(120):
        notes[f"n{i:03d}"] = " ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(3, 60)))
    for i in range(40):  # copy-forward edits of earlier notes
        words = notes[f"n{rnd.randrange(120):03d}"].split()
        if len(words) > 10:
            words[rnd.randrange(len(words))] = "edited"
        notes[f"m{i:03d}"] = "  " + "\n".join(words) + " "
    notes["e1"] = notes["e2"] = notes["e3"] = "same short text"
    df = spark.createDataFrame(sorted(notes.items()), "id string, text string")
    got = {(r["id_a"], r["id_b"]): r["similarity"]
           for r in near_duplicate_pairs(df, "id", "text", threshold=0.7).collect()}
    want = brute_force(notes, 0.7)
    assert set(got) <= set(want)
    assert all(abs(got[p] - want[p]) < 1e-12 for p in got)
    strong = {p for p, s in want.items() if s >= 0.85}
    assert len(strong & set(got)) >= 0.95 * len(strong)
    assert got[("e1", "e2")] == 1.0 and got[("e2", "e3")] == 1.0
