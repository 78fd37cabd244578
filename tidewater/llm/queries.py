"""Jobs over stored tables: each reads its tables under a folder and applies one operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import shared_dir
from tidewater.llm import (bpe, decontamination, filter_audit, language_id, language_model, license_scan, neighbours,
                           simhash, substring_dedup, token_counts, token_files, toxicity)
from tidewater.llm.common import read


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file; its folder is TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, number: int) -> Column:
    """True for the documents of one fold: which fold depends on the id alone. Those without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == number, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside the first of five folds."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    labels = labels.select("doc_id", F.col("toxic").alias("label")).filter(~fold(5, 0))
    scorer = toxicity.fit_scorer(toxicity.labelled_texts(docs, labels))
    return toxicity.score(docs, scorer).select("doc_id", fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item."""
    return decontamination.contamination(read(spark, tables, "documents"), read(spark, tables, "benchmark"), window=10)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(read(spark, tables, "documents"))


def document_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None, folder: str | None = None) -> DataFrame:
    """Writes the corpus as packed token files and lists its documents as read back from them."""
    folder = folder or f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), folder)
    return token_files.read_token_files(spark, folder)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of twenty words that stand earlier in the corpus."""
    return substring_dedup.repeat_digests(read(spark, tables, "documents"), length=20)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from documents outside the first of five folds."""
    docs = read(spark, tables, "documents")
    found = language_id.identify(docs, language_id.fit_centroids(docs.filter(~fold(5, 0))))
    return found.select("doc_id", fold(5, 0).alias("held_out"), "lang_pred", "score", "rejected")


def document_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under models that learn from six of seven folds."""
    return language_model.score_documents(read(spark, tables, "documents"), held_out=fold(7, 2))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of its three-word shingles."""
    return simhash.near_duplicate_groups(read(spark, tables, "documents"), shingle_words=3, max_distance=2)


def document_token_digests(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.token_digests(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def quality_filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return filter_audit.filter_interactions(read(spark, tables, "documents"), read(spark, tables, "labels"))


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it is over 2048."""
    return token_counts.count_tokens(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), limit=2048)
