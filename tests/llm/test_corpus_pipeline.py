from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    last = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch_dir, name)
        stage(spark, docs, sf0001).write.parquet(path)
        out = spark.read.parquet(path)
        assert out.columns == docs.columns
        n = out.count()
        assert 0.5 * last < n <= last, name
        docs, last = out, n
    assert docs.where("text rlike 'token = .[0-9a-f]{40}'").isEmpty()
    assert corpus_pipeline.to_pieces(spark, docs, sf0001).count() == last


def test_other_columns_pass_through_whatever_their_names(spark, sf0001):
    names = ["access", "assign", "hex", "secrets", "items", "hit_runs", "n_words", "base_failed", "rejected", "host", "rest", "id", "n"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns, name
        assert out.count() > 100
        assert out.where(" or ".join(f"{n} is null or {n} <> concat('{n}', doc_id)" for n in names)).isEmpty(), name


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, sf0001, scratch_dir, monkeypatch):
    calls = []

    def keep_some(spark, docs, root):
        calls.append("first")
        return docs.where("doc_id % 2 = 0")

    def stop_once(spark, docs, root):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs.where("doc_id % 3 = 0")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", keep_some), ("second", stop_once)])
    try:
        corpus_pipeline.run(spark, sf0001, scratch_dir)
    except RuntimeError:
        pass
    out = corpus_pipeline.run(spark, sf0001, scratch_dir)
    assert calls == ["first", "second", "second"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert out.count() == docs.where("doc_id % 6 = 0").count()
