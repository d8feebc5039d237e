"""The corpus pipeline over a few documents made up for the test, stage by stage."""

import os

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.texts import prose


def test_each_stage_decides_as_stated(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    text = {i: prose(1000 + i, 150, vocabulary=3000) for i in range(12)}
    shared = prose(77, 120, vocabulary=3000)  # over 400 bytes
    text |= {20: text[3], 21: text[5], 30: f"{prose(9, 150)} {shared} {prose(1, 60)}", 31: f"{prose(2, 200)} {shared} {prose(8, 20)}",
             40: "too short", 41: None, 42: "", 43: "again and again " * 60}
    item = prose(500, 40, vocabulary=3000)
    text[50] = f"{prose(3, 100, vocabulary=3000)} {item} {prose(4, 100, vocabulary=3000)}"
    docs = [(i, t, "en", "web", len(t or "")) for i, t in text.items()] + [(7, text[7], "en", "web", len(text[7]))]
    save = lambda rows, kind, name: spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/{name}.parquet")
    save(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(1, 1, 0)], "doc_id long, quality int, toxic int", "labels")
    save([(1, item)], "item_id long, text string", "benchmark")

    kept, rows = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = rows.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, rows, str(tmp_path)).write.parquet(f"{tmp_path}/stage-{number}")
        rows = spark.read.parquet(f"{tmp_path}/stage-{number}")
        assert number == 4 or rows.columns == columns
        kept.append(rows.collect())
    ids = [sorted(r["doc_id"] for r in stage) for stage in kept[:4]]
    good = [*range(12), 20, 21, 30, 31, 50]
    assert ids[0] == sorted([*good, 7])
    assert ids[1] == [i for i in good if i not in (20, 21)]
    assert ids[2] == ids[1]
    left = {r["doc_id"]: r["text"] for r in kept[2]}
    assert all(shared[5:-5] not in left[i] and r["n_chars"] == len(r["text"]) for i in (30, 31) for r in kept[2])
    assert all(left[i] == text[i] for i in range(2, 12))
    assert ids[3] == [i for i in ids[2] if i != 50]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in kept[3]:
        pieces = sorted((p["start"], p["ids"]) for p in kept[4] if p["doc_id"] == r["doc_id"])
        assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [
            *tokenizer.encode(r["text"], add_special_tokens=False).ids, 1]


def test_passage_of_over_fifty_words_goes_from_all_its_documents(spark, tmp_path):
    passage = prose(77, 52, vocabulary=3000)  # made up, as all texts here
    assert len(passage) < 400
    text = {1: f"{prose(1, 90)} {passage} {prose(2, 60)}", 2: f"{prose(3, 70)} {passage} {prose(4, 80)}", 3: prose(5, 150)}
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in text.items()], "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeats(spark, docs, str(tmp_path)).collect()}
    assert all(passage[5:-5] not in left[i] and len(left[i]) < len(text[i]) - 200 for i in (1, 2)) and left[3] == text[3]
