"""Finding benchmark passages in a corpus with a positional inverted index.

The index is cut by documents: each segment holds, for the words of some documents, the
positions at which each word stands. A segment is one row and is searched where it lies,
so searching moves no postings between tasks. A passage is looked up a window at a time:
the positions of its rarest word in the segment, moved back by the word's place in the
window, are the candidate starts; the next rarer words then strike out the starts at which
they do not stand in their places. With ``slop`` a word may stand up to that many places off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, row_key, stored
from tidewater.llm.words import NOT_ALPHANUMERIC, hashes_of, pieces, split_words, word_hashes

INDEX_SCHEMA = "segment long, doc_ids array<long>, lengths array<int>, terms array<long>, counts array<int>, gaps array<int>"


def build_index(docs: DataFrame) -> DataFrame:
    """One row per segment of documents: its number, their ids and word counts, the sorted terms, how
    often each stands in the segment, and the gaps between its positions.

    Positions count words, with one place left free after each document so that no phrase
    runs from one into the next. Null and empty texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in enumerate(pieces(batches, "text", 4 << 20)):
            words = split_words(piece["text"], NOT_ALPHANUMERIC)
            terms = word_hashes(words).view(np.int64)
            lengths = np.diff(words.first)
            position = np.arange(len(terms)) + np.repeat(np.arange(len(lengths)), lengths)
            order = np.argsort(terms, kind="stable")
            distinct, start = np.unique(terms[order], return_index=True)
            gaps = np.diff(position[order], prepend=0)
            gaps[start] = position[order][start]
            columns = [piece["doc_id"], lengths.astype(np.int32), distinct,
                       np.diff(np.append(start, len(terms))).astype(np.int32), gaps.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 32 | number]),
                 *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns)],
                ["segment", "doc_ids", "lengths", "terms", "counts", "gaps"])

    return docs.select("doc_id", "text").mapInArrow(run, INDEX_SCHEMA)


class Windows(NamedTuple):
    """Windows of test passages of one length: their words as places in ``terms``."""

    item: np.ndarray
    words: np.ndarray


class Tests(NamedTuple):
    ids: list[str]
    terms: np.ndarray
    windows: list[Windows]


def prepare(items: list[tuple[str, str | None]], window: int) -> Tests:
    """Cuts each text into windows of consecutive words; a shorter text is one window."""
    hashed = [h.view(np.int64) for h in hashes_of([t or "" for _, t in items], NOT_ALPHANUMERIC)]
    terms = np.unique(np.concatenate([np.zeros(0, np.int64), *hashed]))
    by_length: dict[int, list] = {}
    for number, words in enumerate(hashed):
        if len(words):
            size = min(window, len(words))
            cut = np.lib.stride_tricks.sliding_window_view(np.searchsorted(terms, words), size)
            by_length.setdefault(size, []).append((np.full(len(cut), number), cut))
    return Tests([i for i, _ in items], terms, [Windows(*map(np.concatenate, zip(*x))) for x in by_length.values()])


def search_segment(tests: Tests, terms: np.ndarray, counts: np.ndarray, gaps: np.ndarray, slop: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Item number, length and start positions for every window that stands in the segment."""
    at = np.minimum(np.searchsorted(terms, tests.terms), max(len(terms) - 1, 0))
    here = terms[at] == tests.terms if len(terms) else np.zeros(len(tests.terms), bool)
    often = np.where(here, counts[at] if len(terms) else 0, 0)
    first = np.cumsum(counts) - counts
    postings: dict[int, np.ndarray] = {}

    def positions(term: int) -> np.ndarray:
        if term not in postings:
            start = first[at[term]]
            postings[term] = np.cumsum(gaps[start : start + often[term]])
        return postings[term]

    for windows in tests.windows:
        for row in np.flatnonzero(here[windows.words].all(1)).tolist():
            words = windows.words[row]
            rarest, *rest = np.argsort(often[words], kind="stable").tolist()
            starts = positions(int(words[rarest])) - rarest
            for place in rest:
                listed = positions(int(words[place]))
                near = np.searchsorted(listed, starts + place - slop)
                starts = starts[(near < len(listed)) & (listed[np.minimum(near, len(listed) - 1)] <= starts + place + slop)]
                if not len(starts):
                    break
            if len(starts):
                yield int(windows.item[row]), len(words), starts


def _search(index: DataFrame, tests: Tests, slop: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(tests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids = batch["doc_ids"][row].values  # may have nulls
                lengths, terms, counts, gaps = (np.asarray(batch[c][row].values) for c in ("lengths", "terms", "counts", "gaps"))
                last = np.cumsum(lengths + 1) - 1  # the free place after each document
                first = last - lengths
                change = np.zeros(int(last[-1]) + 2, np.int32)
                found: set[tuple[int, int]] = set()
                for item, size, starts in search_segment(tests, terms, counts, gaps, slop):
                    doc = np.searchsorted(last, starts.clip(0))
                    np.add.at(change, np.maximum(starts, first[doc]), 1)
                    np.add.at(change, np.minimum(starts + size, last[doc]), -1)
                    found.update((d, item) for d in np.unique(doc).tolist())
                edges = np.diff(np.cumsum(change) > 0, prepend=False, append=False)
                begin, end = np.flatnonzero(edges).reshape(-1, 2).T
                owner = np.searchsorted(last, begin)
                spans = pa.StructArray.from_arrays([pa.array(begin - first[owner]), pa.array(end - first[owner])], ["start", "end"])
                bounds = pa.array(np.searchsorted(owner, np.arange(len(last) + 1)).astype(np.int32))
                items: list[list[str]] = [[] for _ in last]
                for d, item in found:
                    items[d].append(tests.ids[item])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(last), batch["segment"][row].as_py())), pa.array(np.arange(len(last))), doc_ids, pa.array(lengths.astype(np.int64)), pa.ListArray.from_arrays(bounds, spans),
                    pa.array(items, pa.list_(pa.string()))], ["segment", "place", "doc_id", "n_words", "spans", "items"])

    return index.mapInArrow(run, "segment long, place long, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, block_chars: int = 4_000_000) -> DataFrame:
    """Where the passages of ``items`` (``item_id``, ``text``) stand in each document.

    One row per document: ``doc_id``, ``n_words``, ``spans`` (word ranges covered by windows,
    possibly overlapping) and ``items`` (ids as text). Words are runs of letters and digits
    without regard to ASCII case; null and empty texts have none and match nothing. Items are
    searched in blocks of a bounded size, each in one pass over the stored index.
    """
    index = stored(build_index(docs), "passage-index", large_rows=True)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = size // block_chars + 1
    parts = []
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).select(F.col("item_id").cast("string"), "text").collect()
        parts.append(_search(index, prepare([tuple(r) for r in rows], window), slop))
    if n_blocks == 1:
        return parts[0].drop("segment", "place")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy("segment", "place").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                       F.flatten(F.collect_list("items")).alias("items")).drop("segment", "place")


def words_covered(spans: str) -> Column:
    """Number of words in at least one of the spans of the array column."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(F.array_sort(spans), zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["to"]))).alias("n"),
        F.greatest(a["to"], s["end"]).alias("to")), lambda a: a["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside benchmark windows), ``n_items``,
    ``items_sha256`` (of the comma-joined item ids, sorted as text) and ``contaminated``."""
    found = find_passages(docs, items, window)
    names = F.array_sort(F.array_distinct("items"))
    return found.select("doc_id", "n_words", words_covered("spans").alias("n_hit"), F.size(names).cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of any item."""
    key = free_name(docs, "row")
    keyed = docs.withColumn(key, row_key())
    found = contamination(keyed.select(F.col(key).alias("doc_id"), "text"), items, window)
    return keyed.join(found.filter("contaminated").select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)
