import collections
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnus.llm import license_rules, quality, sharding
from tests.llm.texts import ODD, prose

TEXTS = ODD + [prose(i, 20 + 30 * i) for i in range(12)] + [
    "Licensed under the Apache License, Version 2.0. All rights reserved. " * 3, "GNU General Public License v3",
    "General public license, general public license\nCC-BY-SA 4.0 all rights  reserved"]


def table(spark, texts, **extra):
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "no id", None), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "1 as n_words", "'x' as kept", "'y' as labels")


def test_measures_by_brute_force(spark):
    got = {r["row"]["doc_id"]: r for r in quality.measured(table(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in quality.COUNTS) == want, text


def test_binomial_test_is_exact():
    for rejected, good, share in [(0, 100, 0.05), (3, 200, 0.04), (10, 500, 0.03)]:
        tail = sum(math.comb(good, k) * share**k * (1 - share) ** (good - k) for k in range(rejected + 1))
        assert quality.may_reject(rejected, good, share, tail * 1.0001)
        assert not quality.may_reject(rejected, good, share, tail * 0.9999)


def test_cutoffs_reject_junk_and_keep_good_documents(spark):
    good = [(i, prose(i, 80), "en") for i in range(6000)]
    junk = [(10_000 + i, " ".join(w + "***" for w in prose(i, 80).split()), "en") for i in range(50)]
    rare = [(20_000 + i, " ".join(w + "***" for w in prose(i, 80).split()), "xx") for i in range(5)]
    docs = spark.createDataFrame(good + junk + rare, "doc_id long, text string, lang string").selectExpr("*", "doc_id as n_words")
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in junk], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, labels).collect()}
    assert sum(not kept[i] for i, *_ in good) <= 0.02 * len(good)
    assert not any(kept[i] for i, *_ in junk)
    assert all(kept[i] for i, *_ in rare)  # no labels in that language, no cutoff
    rows = quality.keep_good(docs, labels)
    assert rows.columns == docs.columns
    assert {r["doc_id"] for r in rows.collect()} == {i for i, k in kept.items() if k}
    assert quality.judge(docs.where("false"), labels.where("false")).collect() == []


def test_a_few_hundred_good_documents_prove_cutoffs(spark):
    texts = [(i, prose(i, 80), lang) for i, lang in enumerate(["de", "en", "es", "fr"] * 300)]
    junk = [(10_000 + i, " ".join(w + "***" for w in t.split()), lang) for i, t, lang in texts[:80]]
    docs = spark.createDataFrame(texts + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 10_000)) for i, *_ in texts + junk], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.judge(docs, labels).where("kept").collect()}
    assert not any(i in kept for i, *_ in junk)
    assert sum(i not in kept for i, *_ in texts) <= 0.02 * len(texts)


def test_all_rules_together_reject_few_good_documents(spark):
    def cutoffs(**high):
        """Cutoffs from 2,000 good documents; a measure is high in its own range of them."""
        columns = [F.when(F.col("id").between(*high[r]), 0.95).otherwise(0.0).alias(r) if r in high else F.lit(0.0).alias(r)
                   for r in quality.RULES]
        return quality.calibrate(spark.range(2000).select(F.lit("en").alias("stratum"), *columns))["en"]

    assert set(cutoffs()) == set(quality.RULES)
    assert set(cutoffs(repeat_share=(0, 14), capital_share=(20, 34))) < set(quality.RULES)  # 30 are too many, 15 are not
    assert set(cutoffs(symbol_share=(0, 199))) == set(quality.RULES) - {"symbol_share"}  # one rule doesn't stop the others


def test_base_phrases_by_brute_force(spark):
    got = {r["doc_id"]: r for r in license_rules.scan(table(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places, labels = [], set()
        for phrase, (label, _) in license_rules.BASE.items():
            parts = phrase.split()
            found = [k for k in range(len(words)) if words[k:k + len(parts)] == parts]
            places += found
            labels |= {label} if found else set()
        row = got[i]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row["first_word"], row["last_word"]) == ((min(places), max(places)) if places else (None, None))
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


@pytest.mark.parametrize("text, labels, notices", [
    ("This work is licensed under the Apache License, Version 2.0 today", "apache-2.0", 1),
    ("SPDX-License-Identifier: Apache-2.0", "apache-2.0", 1),
    ("released under the GNU General Public License v3", "gpl,gpl-3.0", 1),
    ("shared under CC BY-SA 4.0 and the MIT License", "cc-by,cc-by-sa,mit", 2),
    ("the word mit alone", "", 0)])
def test_the_widest_notice_wins(spark, text, labels, notices):
    row = license_rules.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()[0]
    assert (row["labels"], row["n_notices"]) == (labels, notices)


def test_rules_hold_their_keyword():
    found = license_rules.rules()
    assert len(found) > 200
    for rule in found:
        re.compile(rule.pattern)


def test_exchange_counts_add_up(spark):
    for rows, shards, parts in [([5, 0, 17, 3], 4, 2), ([1], 3, 64), ([1000, 1, 999], 7, 64), ([30] * 20, 5, 3), ([], 2, 64)]:
        blocks = spark.createDataFrame([(b, n) for b, n in enumerate(rows) if n], "block long, rows long")
        matrix = {r["block"]: r["sent"] for r in sharding.exchange_counts(blocks, len(rows), shards, 2, parts).collect()}
        assert {b: sum(sent) for b, sent in matrix.items()} == {b: n for b, n in enumerate(rows) if n}
        sizes = [sum(sent[s] for sent in matrix.values()) for s in range(shards)]
        assert all(n >= 0 for sent in matrix.values() for n in sent) and max(sizes) - min(sizes) <= 1


def test_draws_follow_the_hypergeometric_distribution(spark):
    def drawn(good, bad, picks, n):
        numbers = [F.lit(v).cast("long") for v in (good, bad, picks)]
        return [r[0] for r in spark.range(n).select(sharding.hypergeometric(*numbers, F.xxhash64("id"))).collect()]
    for good, bad, picks in [(4, 6, 5), (25, 75, 40), (3, 0, 2), (0, 5, 2), (7, 2, 8)]:
        n, found = 20_000, collections.Counter(drawn(good, bad, picks, 20_000))
        for k in range(picks + 1):
            share = math.comb(good, k) * math.comb(bad, picks - k) / math.comb(good + bad, picks)
            assert abs(found[k] / n - share) <= 4.5 * math.sqrt(share * (1 - share) / n)
    good, bad, picks = 2 * 10 ** 9, 3 * 10 ** 9, 10 ** 6
    large, variance = drawn(good, bad, picks, 300), picks * 0.4 * 0.6
    assert abs(np.mean(large) - 0.4 * picks) < 4 * math.sqrt(variance / 300)
    assert abs(np.var(large) / variance - 1) < 0.35


def test_counts_of_each_part_spread_like_those_of_a_shuffle(spark):
    parts = F.expr("array(struct(0L as block, 15L as rows), struct(1L as block, 25L as rows), struct(2L as block, 60L as rows))")
    room = F.expr("array(25L, 25L, 25L, 25L)")
    dealt = [r[0] for r in spark.range(4000).select(sharding.deal(parts, room, F.xxhash64("id"))).collect()]
    for part, rows in enumerate((15, 25, 60)):
        variance = rows * 0.25 * 0.75 * (100 - rows) / 99
        for shard in range(4):
            counts = [d[part]["sent"][shard] for d in dealt]
            assert abs(np.mean(counts) - rows / 4) < 4.5 * math.sqrt(variance / 4000)
            assert abs(np.var(counts) / variance - 1) < 0.15


def test_shards_are_even_and_gapless(spark):
    texts = TEXTS + ["copy"] * 300
    docs = table(spark, texts).unionByName(table(spark, texts)).repartition(6)
    rows = sharding.shuffle_to_shards(docs, shards=7, block_rows=50, cell_rows=20).collect()
    assert len(rows) == docs.count()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        text = ("no id" if r["doc_id"] is None else texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_to_shards(docs.repartition(3), shards=7, block_rows=50, cell_rows=20).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert sharding.shuffle_to_shards(docs.where("false"), shards=7).collect() == []
