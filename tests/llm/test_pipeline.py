"""The corpus pipeline on small stored tables: every stage keeps what it should."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_over_the_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).cache()
        assert kept.dtypes == docs.dtypes, name
        assert 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    assert docs.filter(F.length("text") != F.col("n_chars")).count() == 0
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.columns == ["doc_id", "ids"]
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_documents_without_an_id_are_kept_like_others(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    unnamed = docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, unnamed, odd)
        assert kept.dtypes == docs.dtypes and kept.count() == stage(spark, docs, odd).count() > 0, name
