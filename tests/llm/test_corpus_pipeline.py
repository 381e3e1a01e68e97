"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(i, t, None) for i, t in enumerate(["the house", "über", "漢字", "12 34 !!", "½", "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()) == [0, 1, 2]


def test_packing_takes_documents_in_their_written_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.packing, "pack_documents", lambda docs, vocabulary: docs)
    monkeypatch.setattr(corpus_pipeline, "vocabulary_path", lambda: "")
    # Later files are larger, and a scan takes large files first.
    docs = spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", "repeat(sha2(string(id), 512), 1 + int(id / 1000)) AS text")
    docs.write.parquet(f"{scratch_dir}/docs")
    stored = spark.read.parquet(f"{scratch_dir}/docs")
    assert [r.doc_id for r in corpus_pipeline.packed(spark, stored, "").collect()] == list(range(4000))
