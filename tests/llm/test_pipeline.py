"""Stages of the corpus pipeline on small rows made up here."""

import random

import numpy as np

import corpus_pipeline
from sectorflow.llm import language
from tests.llm.texts import odd_docs, sentence


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = odd_docs(spark, ["A clean text.", "日本語", "12 !?", "", None]).selectExpr("*", "string(null) as lang")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1}


def test_texts_in_no_clear_language_go(spark, monkeypatch):
    docs = odd_docs(spark, ["A text that is longer than twenty characters.", "Short one", "12 !?", None])
    network = language.Network.fresh(["aa", "bb"])
    network.weights = {k: np.zeros_like(w) for k, w in network.weights.items()}
    monkeypatch.setattr(language, "trained_network", lambda docs: network)
    # Even odds at first, then 95 in 100 for one language.
    for bias, expected in ((0, {1}), (3, {0, 1})):
        network.weights["bias"][0] = bias
        assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == expected


def test_all_stages_on_documents_with_clashing_columns(spark, tmp_path):
    """Clean texts stay, junk and copies go, a shared passage stays once; the stages' own column names are taken."""
    draw = random.Random(6)
    passage = sentence(draw, 60)
    clean = [sentence(draw, 80) for _ in range(6)]
    texts = [*clean, clean[0], clean[1] + " more", f"{sentence(draw, 70)} {passage}", f"{sentence(draw, 70)} {passage}", "spam " * 80, "too short", "12 !?", "", None]
    rows = [(k, t, "en" if t else None, "web", len(t or ""), 0.5, "x", 1, False, "row") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, score double, lang_pred string, n_words int, kept boolean, `a.b` string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.schema.names == docs.schema.names, name
    found = {r["doc_id"]: r for r in left.collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 8, 9}
    assert all(found[k]["text"] == texts[k] and found[k]["score"] == 0.5 and found[k]["kept"] is False and found[k]["a.b"] == "row" for k in (0, 1, 2, 3, 4, 5, 8))
    assert found[9]["text"] == texts[9].replace(passage, "") and found[9]["n_chars"] == len(found[9]["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(found)
