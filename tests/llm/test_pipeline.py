"""The corpus pipeline from documents to packed sequences.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(2, 9))) for _ in range(words))


def test_a_passage_of_51_words_is_cut_from_both_documents(spark):
    draw = random.Random(3)
    passage = prose(draw, 51)
    own = [prose(draw, 80) for _ in range(4)]
    rows = [(1, f"{own[0]} {passage} {own[1]}", 0), (2, f"{own[2]} {passage}", 0), (3, own[3], len(own[3])), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts[1].split() == own[0].split() + own[1].split()
    assert texts[2].split() == own[2].split()
    assert texts[3] == own[3] and not texts[4]


def test_all_stages_run_over_a_folder(spark, tmp_path):
    draw = random.Random(4)
    clean = [prose(draw, 120) for _ in range(6)]
    # An invented credential.
    secret = "password = hunter2hunter2"
    texts = [*clean[:5], clean[0], f"{clean[5]} {secret}", "too short", None, ""]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in placed} == {0, 1, 2, 3, 4, 6}
    assert all("hunter2" not in (r["text"] or "") for r in placed if "text" in r)
