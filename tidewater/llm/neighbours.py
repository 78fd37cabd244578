"""Nearest vectors by an inverted multi-index.

Both halves of every vector are quantised separately, each to one of a few centroids; the
pair of centroids is the vector's cell. A query visits cells in the order of their summed
distance to it, kept in a heap, until the visited cells hold a given share of all vectors,
and its exact distance to each vector of these cells decides. A share of 1 is an exact search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored


class Codebooks(NamedTuple):
    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of each vector to the centroids of each half."""
        cut = self.first.shape[1]
        return tuple(((h ** 2).sum(1)[:, None] + (c ** 2).sum(1) - 2 * h @ c.T).clip(0)
                     for h, c in ((vectors[:, :cut], self.first), (vectors[:, cut:], self.second)))


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(1).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        centres = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) without vectors that are null, zero or of another
    length than most, or that hold null or non-finite components."""
    found = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(embedding, x -> x != 0)")
    size = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("embedding") == (size.n if size else 0))


def fit_codebooks(vectors: DataFrame, centroids: int = 32, max_rows: int = 10_000) -> Codebooks | None:
    """Centroids of both halves from at most ``max_rows`` vectors; None without vectors."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(max_rows).collect()
    if not rows:
        return None
    points = np.array([r.embedding for r in rows])
    cut = (points.shape[1] + 1) // 2
    return Codebooks(_centroids(points[:, :cut], centroids), _centroids(points[:, cut:], centroids))


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by rising sum of both distances until they hold ``wanted`` vectors.

    ``sizes`` has the vectors of each cell. The heap holds the next pair of each opened row.
    """
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap, cells, reached = [(first[by_first[0]] + second[by_second[0]], 0, 0)], [], 0
    while heap and reached < wanted:
        _, i, j = heapq.heappop(heap)
        cell = by_first[i] * len(second) + by_second[j]
        if sizes[cell]:
            cells.append(cell)
            reached += sizes[cell]
        if j + 1 < len(by_second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return cells


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.8, centroids: int = 32,
            rows_per_task: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors of each query, itself left out: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. Vectors that :func:`usable` leaves out take
    no part on either side. Ties go to the smaller ``vec_id``. If there are fewer than ``k``
    candidates all are returned. Vectors without structure need a large ``share``; clustered
    ones find their neighbours in a small one.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    vectors = usable(vectors)
    books = fit_codebooks(vectors, centroids)
    if books is None:
        return spark.createDataFrame([], schema)
    n_second = len(books.second)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = books.distances(_matrix(batch["embedding"]))
            cells = first.argmin(1) * n_second + second.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))], ["vec_id", "embedding", "cell"])

    index = stored(vectors.mapInArrow(assign, "vec_id long, embedding array<double>, cell int"), "vector-index")
    # One number per pair of centroids.
    counted = index.groupBy("cell").count().toPandas()
    sizes = np.bincount(counted["cell"], counted["count"], len(books.first) * n_second).astype(np.int64)
    # The cells of one centroid of the first half go to tasks of a bounded number of vectors.
    tasks = np.maximum(1, -(-sizes.reshape(-1, n_second).sum(1) // rows_per_task)).tolist()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"query_id": [], "embedding": [], "part": [], "slot": [], "cells": []}
            points = _matrix(batch["embedding"])
            for query, point, first, second in zip(batch["vec_id"].to_pylist(), points, *books.distances(points)):
                # One more than asked for, for the query itself.
                cells = np.array(visited_cells(first, second, sizes, max(k + 1, share * sizes.sum())))
                for part in np.unique(cells // n_second).tolist():
                    for slot in range(tasks[part]):
                        for name, value in zip(out, (query, point, part, slot, cells[cells // n_second == part])):
                            out[name].append(value)
            yield pa.RecordBatch.from_pydict({
                "query_id": pa.array(out["query_id"], pa.int64()), "embedding": pa.array(out["embedding"], pa.list_(pa.float64())),
                "part": pa.array(out["part"], pa.int32()), "slot": pa.array(out["slot"], pa.int32()),
                "cells": pa.array(out["cells"], pa.list_(pa.int32()))})

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held):
            held = held.sort_values("vec_id")
            points, ids, cells = np.stack(held.embedding), held.vec_id.to_numpy(), held.cell.to_numpy()
            for query in asked.itertuples():
                at = np.flatnonzero(np.isin(cells, query.cells) & (ids != query.query_id))
                distance = np.sqrt(((points[at] - query.embedding) ** 2).sum(1))
                best = np.argsort(distance, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query.query_id, "vec_id": ids[at[best]], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    routed = usable(queries).repartition(F.col("vec_id")).mapInArrow(
        route, "query_id long, embedding array<double>, part int, slot int, cells array<int>")
    slots = F.element_at(F.array(*[F.lit(t) for t in tasks]), F.col("part") + 1)
    placed = index.withColumn("part", F.expr(f"cell div {n_second}").cast("int"))
    placed = placed.withColumn("slot", F.pmod(F.xxhash64("vec_id"), slots).cast("int"))
    found = routed.groupBy("part", "slot").cogroup(placed.groupBy("part", "slot")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))
