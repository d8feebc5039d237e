"""Identity clusters and near-duplicate notes on real rows against brute force."""

import re

from somnus.plans import notes, patients
from somnus.plans.model import ClinicModel


def test_identity_clusters_match_union_find(spark, data_root):
    stg = ClinicModel(spark, f"{data_root}/sf0.01").stg_patients
    rows = stg.select("patient_id", "email", "phone").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        find(r["patient_id"])
        keys = []
        if r["email"] is not None:
            keys.append("e:" + r["email"])
        digits = re.sub("[^0-9]", "", r["phone"] or "")
        if r["phone"] is not None and len(digits) >= 10:
            keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                union(owner[k], r["patient_id"])
            else:
                owner[k] = r["patient_id"]
    clusters = {}
    for pid in parent:
        clusters.setdefault(find(pid), []).append(pid)
    want = {(pid, min(members), len(members)) for members in clusters.values() if len(members) > 1
            for pid in members}
    got = {tuple(r) for r in patients.patient_identity_clusters(stg).collect()}
    assert got == want


def shingles(text):
    words = [w for w in re.split(r"[ \t\n\x0b\f\r]+", text.lower()) if w]
    if len(words) < 5:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + 5]) for i in range(len(words) - 4))


def test_note_near_duplicates_against_all_pairs(spark, data_root):
    stg = ClinicModel(spark, f"{data_root}/sf0.01").stg_clinician_notes
    contents = {}
    for r in stg.where("content IS NOT NULL").select("note_id", "content").collect():
        if r[0] not in contents or r[1].encode() < contents[r[0]].encode():
            contents[r[0]] = r[1]
    sets = {k: shingles(v) for k, v in contents.items()}
    ids = sorted(sets)
    want = {}
    for i, a in enumerate(ids):
        sa = sets[a]
        for b in ids[i + 1:]:
            sb = sets[b]
            inter = len(sa & sb)
            if inter:
                sim = inter / len(sa | sb)
                if sim >= 0.7:
                    want[(a, b)] = sim
    got = {(r[0], r[1]): r[2] for r in notes.note_near_duplicates(stg).collect()}
    assert set(got) <= set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)
    strong = {k for k, v in want.items() if v >= 0.85}
    assert len(strong & set(got)) >= 0.95 * len(strong)
