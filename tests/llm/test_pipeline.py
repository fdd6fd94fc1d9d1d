"""The corpus pipeline: every stage's decisions reach its result."""

from __future__ import annotations

import corpus_pipeline
from ledgerlens.llm.queries import score_documents


def test_stages_on_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        after = {r.doc_id for r in docs.collect()}
        assert after < before, name
        before = after
    assert corpus_pipeline.write_tokens(spark, docs, odd).count() == docs.count()


def test_rejected_documents_go(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    rejected = {r.doc_id for r in score_documents(docs, labels).filter("predicted = 0").collect()}
    kept = {r.doc_id for r in corpus_pipeline.keep_good_documents(spark, docs, odd).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - rejected


def test_nothing_is_rejected_without_usable_labels(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    spark.read.parquet(f"{odd}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == docs.count()


def test_mix_keeps_rows_without_id(spark, odd):
    """Rows made up for the test: 9 words are due of 6, the shorter text comes first."""
    schema = spark.read.parquet(f"{odd}/documents.parquet").schema
    docs = spark.createDataFrame([(None, "a b c d", "en", "x", 7), (None, "e f", "en", "x", 3)], schema)
    assert sorted(r.text for r in corpus_pipeline.mix_to_weights(spark, docs, odd).collect()) == ["a b c d", "e f", "e f"]


def test_stages_on_empty_and_null_rows(spark, odd):
    """Rows made up for the test."""
    schema = spark.read.parquet(f"{odd}/documents.parquet").schema
    for rows in ([], [(1, None, None, None, None), (2, "", None, "", 0), (2, "", None, "", 0), (None, "some text", "en", None, 9)]):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.materialize(stage(spark, docs, odd))
        docs.count()
