"""Interactions of filters against applying every order of them document by document."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest

from tidewater.llm.filter_audit import filter_interactions, survivors


def fails(docs: list[tuple]) -> list[set[str]]:
    """The filters that each (doc_id, text, source) fails, one at a time."""
    found = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = [w for w in text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
        found.append({letter for letter, bad in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
        }.items() if bad})
    return found


def by_hand(docs: list[tuple], good: set, toxic: set) -> dict:
    rows, shapley = {}, {}
    failed = fails(docs)
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], f) for d, f in zip(docs, failed) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                lost = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(lost)
                rows[part, "".join(order), step] = [
                    len(left), len(lost), sum(letter in f for _, f in own) - len(lost), sum(f == {letter} for _, f in own),
                    sum(i in good for i, _ in lost), sum(i in toxic for i, _ in lost)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def made_up(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    texts = [None, "", " \t\n", "é ß\x85x", "SHOUT " * 60]
    for _ in range(25):
        words = [pick.choice(["one", "Two", "THREE", "é", "x#", "$"]) if pick.random() < 0.3 else f"w{pick.randrange(60)}"
                 for _ in range(pick.choice([3, 49, 50, 51, 90]))]
        texts.append(pick.choice([" ", "\n", "\t "]).join(words))
    ids = pick.sample(range(-50, 500), 80)
    rows = [(i, pick.choice(texts), pick.choice([None, "", "web", "books"])) for i in ids]
    return rows + rows[:5] + [(None, t, "web") for t in texts[:6]] * 2 + [(rows[0][0], rows[0][1], "other")]


@pytest.mark.parametrize("seed", range(3))
def test_every_order_and_step_equals_filtering_by_hand(spark, seed):
    docs = made_up(seed)
    ids = sorted({d[0] for d in docs if d[0] is not None})
    good, toxic = set(ids[::3]), set(ids[::4])
    labels = [(i, int(i in good), int(i in toxic)) for i in ids[:60] + [i for i in ids[60:] if i in good | toxic]]
    labels += [(labels[0][0], None, None), (None, 1, 1), (10_000, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as mask", "2 as n", "3 as good")
    found = filter_interactions(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len({d[2] or "" for d in docs}) * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == by_hand(docs, good, toxic)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).collect() == []


def test_survivors_of_every_set():
    cells = np.random.default_rng(3).integers(0, 9, (16, 2))
    for active, left in enumerate(survivors(cells)):
        assert (left == sum(cells[m] for m in range(16) if not m & active)).all()
