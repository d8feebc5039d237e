import os

import numpy as np
import pyarrow as pa
import pytest

from somnus.llm import packing, queries, token_counts, token_files
from somnus.llm.text import text_bytes
from somnus.llm.tokens import WordTokenizer, read_definition
from somnus.session import run_folder
from tests.llm.texts import ODD, prose

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = ODD + [prose(i, 30 + 40 * i) for i in range(20)]


def library(name):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return path, tokenizer


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("kept", [400_000, 20])
def test_ids_of_words_are_those_of_the_whole_text(name, kept):
    path, tokenizer = library(name)
    words = WordTokenizer(read_definition(path), kept)
    for texts in (TEXTS, TEXTS[::-1], [None, ""], [], TEXTS[3:9]):
        ids, stops = words.encode(*text_bytes(pa.array(texts, pa.string())))
        assert [ids[a:b].tolist() for a, b in zip(stops[:-1], stops[1:])] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_codes_give_any_token():
    rng = np.random.default_rng(5)
    for ids in (np.zeros(0, int), np.array([0]), np.array([255, 256, 65536, 2**31]), rng.integers(0, 50257, 5000),
                rng.integers(0, 255, 700), rng.integers(60000, 2**24, 1024)):
        codes = token_files.AddressableCodes.of(ids)
        at = rng.permutation(len(ids))
        assert codes.get(at).tolist() == ids[at].tolist()
        for a, b in [(0, len(ids)), *np.sort(rng.integers(0, len(ids) + 1, (60, 2)))]:
            assert codes.slice(int(a), int(b)).tolist() == ids[a:b].tolist()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 61, t, "source", "en", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None, 2)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, start int").repartition(5)


def test_token_files_round_trip(spark, docs, monkeypatch):
    path, tokenizer = library("byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 3000)
    folder = run_folder(spark, "token-files-test")
    token_files.write_token_files(docs, folder, path, end_id=0)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, None, *sorted(r["doc_id"] for r in docs.collect() if r["doc_id"] is not None)]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    start = 0
    for r in got:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_no_documents(spark, docs):
    path, _ = library("byte_bpe_50k.json")
    folder = run_folder(spark, "token-files-test")
    token_files.write_token_files(docs.where("false"), folder, path, end_id=0)
    assert token_files.read_token_files(spark, folder).collect() == []


def test_packed_pieces_hold_every_id_once(docs):
    path, tokenizer = library("word_bpe_49k.json")
    window = 512
    pieces = packing.pack(docs.withColumn("row", docs["doc_id"]), path, end_id=1, window=window).collect()
    by_doc, by_window = {}, {}
    for p in pieces:
        by_window.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        by_doc.setdefault(p["doc"]["doc_id"], []).append((p["start"], p["length"], p["ids"], p["doc_tokens"]))
    for places in by_window.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= window
    for row in docs.where("doc_id is not null").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[row["doc_id"]])
        assert np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist() == ids
        assert all(p[3] == len(ids) for p in parts)
    tokens = sum(p["length"] for p in pieces)
    assert len(by_window) * window - tokens <= 5 * window  # a partial window for each task at most
    assert packing.pack(docs.where("false"), path, end_id=1).collect() == []


def test_a_small_task_is_packed_by_the_squares_rule(spark):
    path, tokenizer = library("word_bpe_49k.json")
    texts = [prose(i, 20 + 37 * i % 500) for i in range(90)]
    sizes = [len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for t in texts]
    assert 40_000 < sum(sizes) < 80_000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, path, end_id=1, window=2048).collect()
    packer, by_rule = packing.SquaresPacker(2048), 0
    for piece, size in zip(pieces, sizes):  # in the order of their placing
        if (piece["sequence_id"], piece["offset"]) != packer.place(size):
            break
        by_rule += size
    assert by_rule > 0.8 * sum(sizes)


def test_squares_rule_takes_the_level_with_the_least_sum():
    rng = np.random.default_rng(3)
    packer = packing.SquaresPacker(10)
    fill = {}
    for length in rng.integers(1, 11, 400).tolist():
        counts = np.bincount([f for f in fill.values() if f < 10], minlength=11)

        def squares(level):
            after = counts.copy()
            if level:
                after[level] -= 1
            after[level + length] += 1
            return int((after[1:10] ** 2).sum())
        best = min(squares(h) for h in range(11 - length) if h == 0 or counts[h])
        home, level = packer.place(length)
        assert level == fill.get(home, 0) and squares(level) == best
        fill[home] = level + length


def test_token_totals_follow_changes(spark, docs):
    path, tokenizer = library("byte_bpe_50k.json")
    counts = token_counts.count_tokens(docs, path, "v1").cache()
    totals = token_counts.TokenTotals(spark, run_folder(spark, "totals-test"))
    assert totals.totals().collect() == []
    assert totals.commit("first", token_counts.inserts(counts))
    assert not totals.commit("first", token_counts.inserts(counts))
    n = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS)
    extra = len(tokenizer.encode("no id", add_special_tokens=False).ids)
    as_set = lambda: {tuple(r) for r in totals.totals().collect()}
    assert as_set() == {("source", "en", "v1", len(TEXTS), n), (None, None, "v1", 2, 2 * extra)}
    totals.commit("second", token_counts.deletes(counts.where("source is null")).unionByName(token_counts.revisions(
        counts.where("source = 'source'").selectExpr("*", "tokens as previous_tokens").withColumn("tokens", counts["tokens"] + 2))))
    assert as_set() == {("source", "en", "v1", len(TEXTS), n + 2 * len(TEXTS))}
    with pytest.raises(ValueError):
        totals.commit("a/b", token_counts.inserts(counts))


def test_token_totals_come_from_several_batches(spark, docs, tmp_path, monkeypatch):
    path, _ = library("byte_bpe_50k.json")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    commit, stored, signs = token_counts.TokenTotals.commit, [], set()

    def watched(self, batch_id, changes):
        signs.update(r["documents"] for r in changes.select("documents").distinct().collect())
        stored.append(commit(self, batch_id, changes))
        return stored[-1]

    monkeypatch.setattr(token_counts.TokenTotals, "commit", watched)
    got = {tuple(r) for r in queries.token_totals(spark, str(tmp_path)).collect()}
    counts = token_counts.count_tokens(docs, path, "byte_bpe_50k")
    assert got == {tuple(r) for r in counts.groupBy("source", "lang", "tokenizer").agg({"*": "count", "tokens": "sum"}).select(
        "source", "lang", "tokenizer", "count(1)", "sum(tokens)").collect()}
    assert signs == {1, 0, -1} and stored == [True, True, True, False]
