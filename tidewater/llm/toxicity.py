"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

Three steps learn the scorer from labelled texts:

1. Count, per n-gram, the toxic and the other texts that hold it. The log of the ratio of
   both rates says how much the n-gram speaks for either class.
2. Keep the n-grams whose ratio stands out most from chance; a text becomes the ratios of
   the kept n-grams that it holds.
3. Fit a logistic regression on these values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.ngrams import ngrams
from tidewater.llm.words import pieces

SIZES = (4, 5, 6)
HASH_BITS = 20


class Scorer(NamedTuple):
    weights: np.ndarray  # by hashed n-gram; 0 for those not kept
    bias: float


def held(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of each text, each once, and the text of each; only those where ``wanted`` is true."""
    grams, owners = ngrams(texts, SIZES, HASH_BITS)
    if wanted is not None:
        keep = wanted[grams]
        grams, owners = grams[keep], owners[keep]
    both = np.unique(owners << HASH_BITS | grams)
    return both & (1 << HASH_BITS) - 1, both >> HASH_BITS


def fit_regression(values: np.ndarray, columns: np.ndarray, rows: np.ndarray, labels: np.ndarray, width: int,
                   penalty: float = 1.0, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by accelerated gradient steps."""
    weight, bias, n = np.zeros(width), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), len(labels)
    # An upper bound of the curvature, by a few power steps.
    v = np.ones(width)
    for _ in range(10):
        v = np.bincount(columns, values * np.bincount(rows, values * v[columns], n)[rows], width)
        top = np.linalg.norm(v)
        if not top:
            return weight, bias
        v /= top
    step = 1 / (0.25 * (top * 1.1 + n) + penalty)
    look, look_bias, t = weight, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(rows, values * look[columns], n) + look_bias, -35, 35))) - labels
        new = look - step * (np.bincount(columns, values * error[rows], width) + penalty * look)
        new_bias = look_bias - step * error.sum()
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        look, look_bias = new + (t - 1) / t_next * (new - weight), new_bias + (t - 1) / t_next * (new_bias - bias)
        weight, bias, t = new, new_bias, t_next
    return weight, bias


def log_ratios(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> tuple[np.ndarray, np.ndarray]:
    """Naive Bayes log-count ratio of each n-gram, and how many standard errors it is from 0."""
    rate = np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))
    error = np.sqrt(np.maximum(1 / (toxic + 1) - 1 / (n_toxic + 2), 0) + np.maximum(1 / (other + 1) - 1 / (n_other + 2), 0))
    return rate, np.abs(rate) / np.maximum(error, 1e-9)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents, stored.

    Labels (``doc_id``, ``label`` 0 or 1) are drawn before they meet the texts, by a hash of the id, so only the
    drawn ones travel. Labels without an id or a document find no text.
    """
    drawn = labels.filter("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    drawn = stored(drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows), "drawn-labels")
    return stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label"), "labelled-texts")


def fit_scorer(labelled: DataFrame, max_rows: int = 20_000, kept_ngrams: int = 4096) -> Scorer:
    """Learns from ``text`` and ``label`` (1 toxic, 0 not; other rows are left out).

    At most about ``max_rows`` rows take part, drawn at random; more labels make no
    better scorer of this size. Without rows of both classes every text scores the share
    of toxic rows (one half without any rows).
    """
    rows = labelled.filter("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    total = rows.count()
    if total > max_rows:
        rows = rows.sample(max_rows / total, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << HASH_BITS), np.int64)
        texts = np.zeros(2, np.int64)
        for piece in pieces(batches, "text"):
            labels = np.asarray(piece["label"])
            grams, owners = held(piece["text"])
            for label in (0, 1):
                found[label] += np.bincount(grams[labels[owners] == label], minlength=1 << HASH_BITS)
                texts[label] += (labels == label).sum()
        at = np.flatnonzero(found.sum(0))
        columns = [np.append(at, -1), np.append(found[1][at], texts[1]), np.append(found[0][at], texts[0])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "toxic", "other"])

    counts = rows.mapInArrow(count, "gram long, toxic long, other long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter("toxic + other > 2 or gram = -1").toPandas()
    whole = counts[counts.gram == -1]
    n_toxic, n_other = int(whole.toxic.sum()), int(whole.other.sum())
    weights = np.zeros(1 << HASH_BITS)
    if not n_toxic or not n_other:
        return Scorer(weights, float(np.log((n_toxic + 1) / (n_other + 1))))
    counts = counts[counts.gram >= 0].sort_values("gram")
    ratio, strength = log_ratios(counts.toxic.to_numpy(), counts.other.to_numpy(), n_toxic, n_other)
    kept = np.sort(np.argsort(-strength, kind="stable")[:kept_ngrams])
    grams, ratio = counts.gram.to_numpy()[kept], ratio[kept]
    wanted = np.zeros(1 << HASH_BITS, bool)
    wanted[grams] = True

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found, owners = held(piece["text"], wanted)
            bounds = np.searchsorted(owners, np.arange(piece.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.searchsorted(grams, found).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([piece["label"], lists], ["label", "grams"])

    described = rows.mapInArrow(describe, "label int, grams array<int>").toArrow().combine_chunks()
    if not described.num_rows:
        return Scorer(weights, 0.0)
    lists = described["grams"].combine_chunks()
    columns = np.asarray(lists.flatten()).astype(np.int64)
    owners = np.repeat(np.arange(described.num_rows), np.asarray(pc.list_value_length(lists)))
    fitted, bias = fit_regression(ratio[columns], columns, owners, np.asarray(described["label"]).astype(float), len(grams))
    weights[grams] = fitted * ratio
    return Scorer(weights, bias)


def score_texts(texts: pa.Array, scorer: Scorer) -> np.ndarray:
    grams, owners = held(texts, scorer.weights != 0)
    total = np.bincount(owners, scorer.weights[grams], len(texts)) + scorer.bias
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``score``, the chance from 0 to 1 that a text is toxic.

    Null and empty texts hold no n-grams and get the score of the bias alone. Every row is
    scored by its own text, also where ids are null or repeated.
    """
    model = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(score_texts(piece["text"], model.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
