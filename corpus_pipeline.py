"""Turns a documents table into a clean training corpus, one stored stage after another.

``STAGES`` lists the stages in order. Each is a function of (spark, docs, tables folder) that
returns the documents it keeps, with the columns of ``documents``; the last returns tokens.
:func:`run` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, language_id, simhash, substring_dedup
from tidewater.llm.common import read, stored
from tidewater.llm.queries import tokenizer_file


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents of no known language and those without letters."""
    return language_id.keep_known(docs, language_id.fit_centroids(docs))


def one_of_each_near_duplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_distance=2).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of twenty words that stand earlier in the corpus out of the texts."""
    kept = substring_dedup.remove_repeats(docs, length=20)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, tables, "benchmark"), window=10)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each text."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_near_duplicate),
    ("repeated passages", without_repeated_passages),
    ("benchmark text", without_benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of the clean corpus; every stage is stored before the next one reads it."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"stage-{name.replace(' ', '-')}")
    return docs
