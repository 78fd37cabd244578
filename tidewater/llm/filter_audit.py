"""How quality filters of a corpus interact: what each removes in every order of applying them.

The corpus is read once. Each document becomes a mask of the filters that it fails, and each
part of the corpus (a source) at most 2^n counted masks. All orders follow from the survivors of
the 2^n sets of filters. A walk in Gray code visits the sets so that each differs from the one
before by one filter: it keeps, for each mask, the number of active filters that it fails, and
moves a mask's documents out of or into the survivors when that number leaves or reaches zero.
A step of an order is then the difference of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters() -> dict[str, Column]:
    """Failure conditions on ``text``, which must not be null, by the letter of their filter.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of the characters are
    capitals A-Z; D: holds one of ``#$%&*|``. Words are runs without ASCII white space.
    """
    words = F.array_remove(F.split("text", "[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * F.lit(100) < F.size(words) * F.lit(65),
        "C": capitals.cast("long") * 100 > F.length("text").cast("long") * 5,
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part: str = "source") -> DataFrame:
    """``part``, ``mask``, ``n``, ``good``, ``toxic``: documents by the filters that they fail.

    Bit i of the mask stands for the i-th filter; one more bit after them marks documents whose
    text is identical to that of a document with a smaller id. ``good`` and ``toxic`` count those
    labelled with quality 1 and with toxic 1.
    """
    text = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    # From here on a document is a short row: its text is only compared by digest.
    rows = text.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    labels = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = rows.join(labels, "doc_id", "left").select(
        "doc_id", "digest", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    # Repeated ids are counted together, so that the first id of a text stands in one row of each kind.
    kind = ["part", "mask", "good", "toxic"]
    rows = rows.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    unnamed = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0))
    copies = rows.groupBy("digest", *kind).agg(F.sum("n").alias("n"), unnamed.alias("unnamed"), first.alias("first"))
    # Copies are few rows by now: one for each kind. Those with the smallest id pass, and so do those without one.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.col("unnamed") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    copies = copies.select(*kind, "n", passing.alias("passing"))
    totals = copies.groupBy(*kind).agg(F.sum("n").alias("n"), F.sum("passing").alias("passing"))
    repeated = F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("passing")).alias("n"))
    split = F.explode(F.array(F.struct("mask", F.col("passing").alias("n")), repeated)).alias("cell")
    cells = totals.select("part", "good", "toxic", split)
    return cells.groupBy("part", F.col("cell.mask").alias("mask")).agg(
        F.sum("cell.n").alias("n"), F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every set of filters.

    ``cells`` has a row for each mask of failed filters, ``cells[mask]``, of any further shape; the
    result has one for each set of active filters, likewise.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)  # of each mask: active filters that it fails
    left, active = cells.sum(axis=0), 0
    states = np.empty_like(cells)
    states[0] = left
    for turn in range(1, len(cells)):
        toggled = turn & -turn
        active ^= toggled
        hit = (masks & toggled) > 0
        if active & toggled:
            left = left - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(axis=0)
        states[active] = left
    return states


def order_steps(states: np.ndarray, names: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Every order of the filters, the steps in each, and :data:`COUNTS` of every step.

    ``states[set]`` has ``(n, good, toxic)`` of each part; the counts have the shape (order and
    step, part, count).
    """
    orders, steps, filters, rows = [], [], [], []
    every = len(states) - 1
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order):
            lost = states[before] - states[before | 1 << f]
            failing = states[0] - states[1 << f]
            unique = states[every ^ 1 << f] - states[every]
            rows.append(np.stack([states[before | 1 << f][:, 0], lost[:, 0], (failing - lost)[:, 0], unique[:, 0], lost[:, 1], lost[:, 2]], axis=1))
            orders.append("".join(names[i] for i in order))
            steps.append(step + 1)
            filters.append(f)
            before |= 1 << f
    counts, filters = np.stack(rows), np.array(filters)
    total = np.stack([counts[filters == f, :, 1].sum(axis=0) for f in range(len(names))])
    return orders, np.array(steps), np.concatenate([counts, total[filters][:, :, None]], axis=2)


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None,
                        repeats: str = "E", part: str = "source") -> DataFrame:
    """One row per part of the corpus, order of the filters and step.

    ``part``, ``filter_order``, ``step`` and, of the part's documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter, removed earlier), ``unique_fails`` (fail
    only its filter), ``good_lost`` and ``toxic_lost`` (removed by it, with that label), ``shapley``
    (what its filter removes, summed over all orders).

    ``filters`` are failure conditions by one-letter name; the filter ``repeats``, for texts that a
    smaller id has too, comes after them. There are n! orders of n filters, so use a handful.

    Null texts count as empty, null parts as the empty string. Documents without an id are no
    repeats and make none; rows with the same id and text repeat only smaller ids. Several
    labels of a document count as one that is good, or toxic, if any is. An empty table has no parts.
    """
    filters = text_filters() if filters is None else filters
    names = "".join(filters) + repeats
    cells = failure_masks(docs, labels, filters, part)
    # At most 2^n short rows for each part.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                lists = batch["cells"]
                row = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
                mask, *counts = (np.asarray(x) for x in lists.flatten().flatten())
                table = np.zeros((1 << len(names), len(lists), 3), np.int64)
                table[mask, row] = np.stack(counts, axis=1)
                orders, steps, counts = order_steps(survivors(table), names)
                n = len(lists)
                columns = {"part": batch["part"].take(pa.array(np.tile(np.arange(n), len(orders)))),
                           "filter_order": pa.array(np.repeat(np.array(orders, object), n), pa.string()),
                           "step": pa.array(np.repeat(steps, n), pa.int32())}
                columns |= {name: pa.array(counts[:, :, i].ravel()) for i, name in enumerate(COUNTS)}
                yield pa.RecordBatch.from_pydict(columns)

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return parts.mapInArrow(run, f"part string, filter_order string, step int, {counts}")
