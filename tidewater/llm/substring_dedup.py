"""Removing passages that repeat anywhere in a corpus.

A passage is a number of consecutive words of one document. Of equal passages the first
stays, by document id and then by place; words covered by any later one go. Rows of equal id
and text are one document that is stored repeatedly: none is a repeat of the other, and all
keep the same words. Documents without an id come after all others.

Recompression gives equal passages equal high-level symbols in any context. The corpus is stored once
in segments. Each segment first tells its distinct symbols, about one for five words; only
passages around a symbol that another segment has too are then sent, as a hash of their words, to be
verified and put in order. Of passages that repeat within a segment only the first is sent, so a
text with many copies sends no more than one passage per segment to any group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress as pick
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.common import free_name, packed, stored, unpacked
from tidewater.llm.recompression import RangeHashes, passage_names
from tidewater.llm.words import mixed, pieces, split_words, word_hashes

PASSAGE_WORDS = 20
PASSAGES_PER_GROUP = 2_000_000
SEGMENT_BYTES = 4 << 20
# Small corpora too are spread over this many groups, so that any cluster is busy.
LEAST_GROUPS = 64
def _to_planes(numbers: np.ndarray) -> bytes:
    """Small numbers as all lowest bytes, then all second bytes, and so on: easy to compress."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _identity() -> Column:
    """What tells documents apart: the id with a mark of the text, or without an id the text's hash and -1."""
    text = F.xxhash64("text")
    mark = F.when(F.col("doc_id").isNull(), -1).otherwise(text.bitwiseAND(F.lit(0x7FFFFFFF))).cast("int")
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), text).alias("id"), mark.alias("mark"))


def _in_order(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of documents, and which of them in that order differ from the one before."""
    order = np.lexsort((marks, ids, marks < 0))
    ids, marks = ids[order], marks[order]
    return order, np.append(np.ones(min(len(ids), 1), bool), (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]))


class Passages(NamedTuple):
    """The distinct documents of a segment, in order, and their passages."""

    rows: np.ndarray  # the document of each row
    ids: np.ndarray
    marks: np.ndarray
    first: np.ndarray  # word at which each document begins, and one more
    symbols: np.ndarray  # of the words
    starts: np.ndarray  # word at which each passage begins
    keys: np.ndarray  # hash of its words
    again: np.ndarray  # whether an equal one comes before it here

    def names(self, length: int) -> np.ndarray:
        text = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        return passage_names(self.symbols, text, self.starts, length)


def _passages(batch: pa.RecordBatch, length: int) -> Passages:
    """``batch`` as stored by :func:`_segments`: its first columns are the id and mark of each document."""
    ids, marks = np.asarray(batch[0]), np.asarray(batch[1])
    order, new = _in_order(ids, marks)
    rows = np.empty(len(ids), np.int64)
    rows[order] = np.cumsum(new) - 1
    words = split_words(batch["text"].take(pa.array(order[new])), lower=False)
    n_words = np.diff(words.first)
    end = np.repeat(words.first[1:], n_words)
    starts = np.flatnonzero(np.arange(len(end)) + length <= end)
    symbols = word_hashes(words)
    keys = RangeHashes(symbols)(starts, starts + length)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return Passages(rows, ids[order[new]], marks[order[new]], words.first, symbols, starts, keys, again)


def _segments(docs: DataFrame) -> DataFrame:
    """``segment`` and ``docs``: compressed batches of documents with their identity, stored."""
    identity = [F.col("_identity.id").alias(free_name(docs, "id")), F.col("_identity.mark").alias(free_name(docs, "mark"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in enumerate(pieces(batches, "text", SEGMENT_BYTES)):
            segment = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([packed(piece)])], ["segment", "docs"])

    rows = docs.withColumn("_identity", _identity()).select(*identity, *[F.col(f"`{c}`") for c in docs.columns])
    return stored(rows.mapInArrow(run, "segment long, docs binary"), "passage-segments", large_rows=True)


def _by_part(numbers: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    """Each part with the places of its numbers."""
    part = (mixed(numbers) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return [(int(part[at[0]]), at) for at in np.split(order, cuts)] if len(order) else []


def _answered(segments: DataFrame, answers: DataFrame) -> DataFrame:
    """``segments`` with the ``found`` of all their ``answers``, null without any."""
    return segments.join(answers.groupBy("segment").agg(F.collect_list("found").alias("found")), "segment", "left")


def shared_names(segments: DataFrame, length: int, parts: int) -> DataFrame:
    """``segment`` and ``found``: which of its passages' names other segments have too."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, blob in zip(batch["segment"].to_pylist(), batch["docs"]):
                names = np.unique(_passages(unpacked(blob), length).names(length))
                rows = _by_part(names, parts)
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([segment] * len(rows), pa.int64()), "part": pa.array([part for part, _ in rows], pa.int32()),
                    "names": pa.array([names[at].tobytes() for _, at in rows], pa.binary())})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        told = [np.frombuffer(raw, np.uint64) for raw in group.names]
        names, code, count = np.unique(np.concatenate(told), return_inverse=True, return_counts=True)
        shared = np.split(count[code] > 1, np.cumsum([len(n) for n in told])[:-1])
        answers = pd.DataFrame({"segment": group.segment, "found": [n[s].tobytes() for n, s in zip(told, shared)]})
        return answers[answers.found.str.len() > 0]

    told = segments.mapInArrow(tell, "segment long, part int, names binary")
    return told.groupBy("part").applyInPandas(meet, "segment long, found binary")


def later_passages(segments: DataFrame, length: int, parts: int) -> DataFrame:
    """``segment`` and ``found``: the words at which passages begin that also begin earlier in another segment.

    Of equal passages in a segment only the first counts here.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, blob, found in zip(batch["segment"].to_pylist(), batch["docs"], batch["found"].to_pylist()):
                own = _passages(unpacked(blob), length)
                shared = np.frombuffer(b"".join(found), np.uint64)
                sent = np.flatnonzero(~own.again & np.isin(own.names(length), shared))
                rows = []
                for part, at in _by_part(own.keys[sent], parts):
                    start = own.starts[sent[at]]
                    doc = np.searchsorted(own.first, start, "right") - 1
                    some, count = np.unique(doc, return_counts=True)
                    rows.append((part, own.keys[sent[at]].tobytes(), _to_planes(np.diff(start, prepend=0)),
                                 own.ids[some], own.marks[some], own.first[some], count))
                kinds = (pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3)
                columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
                yield pa.RecordBatch.from_arrays([pa.array([segment] * len(rows), pa.int64()), *columns],
                                                 ["segment", "part", "keys", "gaps", "ids", "marks", "firsts", "counts"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.concatenate(group.counts.to_list())
        ids, marks = np.concatenate(group.ids.to_list()), np.concatenate(group.marks.to_list())
        ranked, new = _in_order(ids, marks)
        rank = np.empty(len(ids), np.int32)
        rank[ranked] = np.cumsum(new) - 1
        doc = np.repeat(rank, counts)
        place = np.concatenate([np.cumsum(_from_planes(g)) for g in group.gaps])
        start = place - np.repeat(np.concatenate(group.firsts.to_list()), counts)
        keys = np.frombuffer(b"".join(group["keys"]), np.uint64)
        row = np.repeat(np.arange(len(group)), group["keys"].str.len() // 8)
        order = np.lexsort((start, doc, keys))
        # The earliest place of each passage; a document that is stored repeatedly has it several times.
        run = np.append(True, keys[order][1:] != keys[order][:-1])
        earliest = order[run][np.cumsum(run) - 1]
        later = np.sort(order[(doc[order] != doc[earliest]) | (start[order] != start[earliest])])
        some, first = np.unique(row[later], return_index=True)
        found = [x.astype("<i4").tobytes() for x in np.split(place[later], first[1:])] if len(some) else []
        return pd.DataFrame({"segment": group.segment.to_numpy()[some], "found": pd.Series(found, dtype=object)})

    asked = _answered(segments, shared_names(segments, length, parts)).filter("found is not null")
    sent = asked.mapInArrow(send, "segment long, part int, keys binary, gaps binary, ids array<long>, marks array<int>, "
                                  "firsts array<int>, counts array<int>")
    return sent.groupBy("part").applyInPandas(compare, "segment long, found binary")


def _map_kept(docs: DataFrame, length: int, use: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """Applies ``use`` to batches of ``docs`` and, for each text, which of its words stay."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_GROUPS, int(size / 6 / PASSAGES_PER_GROUP) + 1)
    segments = _segments(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob, found in zip(batch["docs"], batch["found"].to_pylist()):
                rows = unpacked(blob)
                own = _passages(rows, length)
                gone = np.concatenate([own.starts[own.again], np.frombuffer(b"".join(found or []), "<i4")])
                change = np.bincount(gone, minlength=own.first[-1] + 1) - np.bincount(gone + length, minlength=own.first[-1] + 1)
                kept = np.split(np.cumsum(change[:-1]) == 0, own.first[1:-1])
                yield use(rows.select(range(2, rows.num_columns)), [kept[i] for i in own.rows])

    return _answered(segments, later_passages(segments, length, parts)).select("docs", "found").mapInArrow(run, schema)


def repeat_digests(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words joined by blanks.

    Null and empty texts have no words and the digest of nothing.
    """

    def digest(rows: pa.RecordBatch, kept: list[np.ndarray]) -> pa.RecordBatch:
        texts = rows["text"].cast(pa.binary()).to_pylist()
        sums = [hashlib.sha256(b" ".join(pick((text or b"").split(), keep.tolist()))).hexdigest() for text, keep in zip(texts, kept)]
        return pa.RecordBatch.from_arrays([
            rows["doc_id"], pa.array([len(k) for k in kept], pa.int64()), pa.array([int(len(k) - k.sum()) for k in kept], pa.int64()),
            pa.array(sums, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return _map_kept(docs.select("doc_id", "text"), length, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """The documents with later passages cut out of ``text``.

    White space before a kept word stays as it is. Documents of which nothing is left go;
    those without words from the start stay. Other columns are unchanged.
    """

    def cut(rows: pa.RecordBatch, kept: list[np.ndarray]) -> pa.RecordBatch:
        texts, stays = rows["text"].to_pylist(), np.ones(rows.num_rows, bool)
        for row, keep in enumerate(kept):
            if keep.all():
                continue
            words = split_words(rows["text"].slice(row, 1), lower=False)
            stays[row] = keep.any()
            # A word takes the white space after it along.
            size = np.diff(np.append(words.starts, len(words.data)))
            inside = np.append(np.ones(words.starts[0], bool), np.repeat(keep, size))
            texts[row] = words.data[inside].tobytes().decode()
        columns = [pa.array(texts, c.type) if name == "text" else c for name, c in zip(rows.schema.names, rows.columns)]
        return pa.RecordBatch.from_arrays(columns, rows.schema.names).filter(pa.array(stays))

    return _map_kept(docs, length, cut, docs.schema)
