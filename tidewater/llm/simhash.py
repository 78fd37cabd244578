"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; bit i is 1 if more than half of its word shingles
have bit i set in their XXH64 hash. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Finding close fingerprints compares no two documents that share nothing: the bits are cut
into ``max_distance + 3`` blocks, and a close pair agrees on at least three whole blocks.
Every choice of three blocks is one join key of about 38 bits. Equal fingerprints are one
row before the join, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, row_key, stored
from tidewater.llm.components import connected_components
from tidewater.llm.words import pieces, split_words

BITS = 64
SHARED_BLOCKS = 3
_LOW_BITS = np.uint64(0x0101010101010101)


def _shingle_hashes(words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every shingle, and each text's range of shingles."""
    lengths = words.ends - words.starts
    to = np.cumsum(lengths + 1)
    joined = np.full(int(to[-1]) if len(to) else 0, 32, np.uint8)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    joined[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = words.data[inside]
    n_words = np.diff(words.first)
    n = np.where(n_words == 0, 0, np.maximum(n_words - size + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    start = words.first[text] + np.arange(len(text)) - bounds[text]
    end = np.minimum(start + size, words.first[text + 1]) - 1
    raw = joined.tobytes()
    cut = map(raw.__getitem__, map(slice, (to[start] - lengths[start] - 1).tolist(), (to[end] - 1).tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(42)), np.uint64, len(text)), bounds


def _majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per range of hashes, the number whose bits are those set in over half of them."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    n = np.diff(bounds)
    full = np.flatnonzero(n)
    if not len(full):
        return out
    # Sums of 255 at most fit the eight byte lanes of a word; they are then added up.
    parts = -(-n[full] // 255)
    first = np.concatenate([[0], np.cumsum(parts)[:-1]])
    at = np.repeat(bounds[full] - 255 * first, parts) + 255 * np.arange(int(parts.sum()))
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, at)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        for lane in range(8):
            most = counts[:, lane] * 2 > n[full]
            out[full] |= most.astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint of each text as a signed 64-bit number.

    ASCII capitals count as small letters; words are split at ASCII white space. A text of
    fewer words than a shingle is one shingle; one without words, or null, has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes = _majority(*_shingle_hashes(split_words(piece["text"]), shingle_words))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(hashes.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks such that two fingerprints within the distance agree under at least one."""
    edges = np.linspace(0, BITS, max_distance + SHARED_BLOCKS + 1).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:])]
    masks = [sum(x) for x in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids whose fingerprints differ in 1 to ``max_distance`` bits.

    ``distinct`` has ``id`` and ``fingerprint``, each fingerprint once.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(max_distance)])
    keyed = distinct.select("id", "fingerprint", F.posexplode(masks).alias("block", "mask"))
    keyed = keyed.select("id", "fingerprint", "block", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    left, right = keyed.alias("l"), keyed.alias("r")
    near = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_distance
    same = (F.col("l.block") == F.col("r.block")) & (F.col("l.key") == F.col("r.key"))
    return (left.join(right, same & (F.col("l.id") < F.col("r.id")) & near)
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` that links lead to, itself included.

    Empty and null texts share fingerprint 0 and so one group. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct, max_distance))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest ``doc_id``.

    A row without an id stays only if its whole group has none. Of rows with equal id and text one stays.
    """
    key = free_name(docs, "row")
    keyed = docs.withColumn(key, row_key())
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words, max_distance)
    ids = keyed.select(F.col(key).alias("row"), F.col("doc_id").alias("id"))
    named = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first"))
    return keyed.join(first.select(F.col("first.row").alias(key)), key, "left_semi").dropDuplicates([key]).select(docs.columns)
