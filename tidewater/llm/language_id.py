"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

Texts become normalised vectors of hashed letter n-grams, weighed by rarity. Each language
has several centroids, found by k-means among its labelled texts, so that prose, headings
and lists of one language need not look alike. A text gets the language of the centroid
with the largest cosine. It is rejected if that cosine is far below what texts of the
language have: the text is then of no known language, or no text at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.ngrams import ngrams
from tidewater.llm.words import pieces

SIZES = (1, 2, 3)
HASH_BITS = 12
WIDTH = 1 << HASH_BITS
UNKNOWN = "und"


class Centroids(NamedTuple):
    languages: list[str]  # of each centroid
    vectors: np.ndarray
    floors: np.ndarray  # least cosine that a text of the centroid may have
    rarity: np.ndarray


def counts(texts: pa.Array) -> np.ndarray:
    grams, owners = ngrams(texts, SIZES, HASH_BITS)
    return np.bincount(owners << HASH_BITS | grams, minlength=len(texts) * WIDTH).reshape(len(texts), WIDTH)


def vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    found = np.log1p(counts(texts).astype(np.float32)) * rarity.astype(np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Normalised centroids by cosine k-means, and each one's least usual cosine."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.stack([points[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosine = points @ centres.T
    nearest, best = cosine.argmax(1), cosine.max(1)
    floors = [np.quantile(best[nearest == i], 0.01) if (nearest == i).any() else np.quantile(best, 0.01) for i in range(len(centres))]
    return centres, np.array(floors)


def fit_centroids(labelled: DataFrame, rows_per_language: int = 3000, centroids: int = 4, tolerance: float = 0.4) -> Centroids:
    """Learns from ``text`` and ``lang``; rows without either are left out.

    At most about ``rows_per_language`` rows of each language take part, drawn at random.
    ``tolerance`` is the share of a language's least usual cosine (the lowest hundredth at its
    loosest centroid) under which texts are rejected.
    """
    rows = labelled.filter("lang is not null and text is not null").select("text", "lang")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Centroids([], np.zeros((0, WIDTH)), np.zeros(0), np.ones(WIDTH))
    rows = rows.sampleBy("lang", {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}, seed=1)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, total = np.zeros(WIDTH, np.int64), 0
        for piece in pieces(batches, "text"):
            texts += (counts(piece["text"]) > 0).sum(0)
            total += piece.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, WIDTH)), pa.array(np.append(total, texts))], ["gram", "texts"])

    seen = rows.mapInArrow(frequencies, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas()
    seen = seen.set_index("gram").texts.reindex(range(-1, WIDTH), fill_value=0).to_numpy()
    rarity = np.log((seen[0] + 1) / (seen[1:] + 1)) + 0.1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = [x.tobytes() for x in vectors(piece["text"], rarity)]
            yield pa.RecordBatch.from_arrays([piece["lang"], pa.array(rows, pa.binary())], ["lang", "vector"])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        points = np.frombuffer(b"".join(sorted(group.vector)), np.float32).reshape(-1, WIDTH)
        centres, floors = cluster(points, centroids)
        return pd.DataFrame({"lang": group.lang.iloc[0], "centre": [c.tolist() for c in centres], "floor": floors.min()})

    learned = rows.mapInArrow(describe, "lang string, vector binary").groupBy("lang").applyInPandas(
        learn, "lang string, centre array<float>, floor double").toPandas().sort_values("lang", kind="stable")
    return Centroids(learned.lang.tolist(), np.array(learned.centre.tolist(), np.float32), learned.floor.to_numpy() * tolerance, rarity)


def nearest(texts: pa.Array, known: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language of each text, its cosine, and whether it is rejected."""
    names = np.array([*known.languages, UNKNOWN], object)
    cosine = np.full((len(texts), 1), -1.0)
    if known.languages:
        cosine = vectors(texts, known.rarity) @ known.vectors.T
    letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)) & bool(known.languages)
    best = np.where(letters, cosine.argmax(1), len(names) - 1)
    score = np.where(letters, np.clip(cosine.max(1), 0, 1), 0.0)
    return names[best], score.astype(float), score < np.append(known.floors, 2.0)[best]


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` per document.

    Texts that are null or hold no letter are ``und``, with score 0, and rejected. A rejected
    text with letters still names its nearest language. Without any learned language all are ``und``.
    Every row is judged by its own text, also where ids are null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            names, score, rejected = nearest(piece["text"], shared.value)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known(docs: DataFrame, model: Centroids) -> DataFrame:
    """The documents that :func:`identify` doesn't reject, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield piece.filter(pa.array(~nearest(piece["text"], shared.value)[2]))

    return docs.mapInArrow(run, docs.schema)
