"""Nearest vectors against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm.neighbours import nearest


def brute(rows: dict[int, list[float]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        found = sorted((float(np.sqrt(((np.array(v) - rows[q]) ** 2).sum())), i) for i, v in rows.items() if i != q)
        out += [(q, rank, i, pytest.approx(d, abs=1e-12)) for rank, (d, i) in enumerate(found[:k], 1)]
    return out


@pytest.fixture(scope="module")
def table():
    made = np.random.default_rng(4).normal(size=(300, 7)).round(3)
    made[50:90] = made[3]  # many copies of one vector
    return {i: v.tolist() for i, v in enumerate(made)}


def frame(spark, rows, extra=()):
    return spark.createDataFrame([*rows.items(), *extra], "vec_id long, embedding array<double>").repartition(3)


def test_whole_share_is_exact_and_odd_vectors_take_no_part(spark, table):
    odd = [(900, None), (1000, [0.0] * 7), (1100, [None] + [1.0] * 6), (1200, [float("nan")] * 7), (1300, [float("inf")] * 7), (1400, [1.0])]
    vectors = frame(spark, table, odd)
    got = nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=5, share=1.0, centroids=4, rows_per_task=40)
    assert [tuple(r) for r in sorted(got.collect())] == brute(table, range(0, 300, 20), 5)


def test_partial_share_finds_most(spark, table):
    vectors = frame(spark, table)
    got = nearest(vectors, vectors.filter("vec_id % 10 = 0"), k=5, centroids=8)
    found = {(r.query_id, r.vec_id) for r in got.collect()}
    want = {(q, i) for q, _, i, _ in brute(table, range(0, 300, 10), 5)}
    assert len(found & want) >= 0.9 * len(want)


def test_few_and_no_candidates(spark):
    vectors = frame(spark, {0: [1.0, 2.0], 1: [1.0, 1.0]})
    assert [tuple(r) for r in nearest(vectors, vectors.filter("vec_id = 0")).collect()] == [(0, 1, 1, 1.0)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
