"""Scoring documents by how well language models of the corpus predict them.

Two models learn from the training documents: plain counts of whole words, and the
hierarchical Pitman-Yor model of words after the word before them, of words alone and of
their letters. The corpus is stored once in segments of a few megabytes. Each segment sends
its distinct words, and which words follow them, in one row per group of words, and gets
counts and seating back the same way, so no row per word is ever moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import pitman_yor
from tidewater.llm.common import packed, stored, unpacked
from tidewater.llm.words import mixed, pieces, split_words, word_hashes

BYTES_PER_GROUP = 20_000_000
# Small corpora too are spread over this many groups, so that any cluster is busy.
LEAST_GROUPS = 24
# Where neighbouring words are counted, they are told apart by the upper 48 bits of their keys.
SHORT_KEY = np.uint64((1 << 64) - (1 << 16))
WORD_END, TEXT_END = 32, 10


class Followers(NamedTuple):
    """Distinct pairs of neighbouring tokens, sorted by the first and then by the second."""

    codes: np.ndarray  # distinct pair that each token ends
    before: np.ndarray  # both tokens as places among the segment's keys
    word: np.ndarray
    counts: np.ndarray  # in training documents


class Segment(NamedTuple):
    """Distinct words of some documents, sorted by key, the end of a text being one."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray  # tokens of each document
    codes: np.ndarray  # distinct word of each token
    keys: np.ndarray
    letters: np.ndarray  # of the distinct words, each with its end mark
    letter_counts: np.ndarray

    def training_counts(self) -> np.ndarray:
        return np.bincount(self.codes[np.repeat(~self.held_out, self.lengths)], minlength=len(self.keys))

    def followers(self) -> Followers:
        # The end of a text stands before each first word, also before that of the first text.
        pairs, codes = np.unique(np.roll(self.codes, 1) * len(self.keys) + self.codes, return_inverse=True)
        counts = np.bincount(codes[np.repeat(~self.held_out, self.lengths)], minlength=len(pairs))
        return Followers(codes, *np.divmod(pairs, len(self.keys)), counts)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as all lowest bytes, then all second bytes, and so on, compressed."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _joined(column: Iterable[bytes], kind: type, sums: bool = False) -> np.ndarray:
    """The numbers of all rows, or the running sums of each."""
    rows = [_unpack(raw, kind) for raw in column]
    return np.concatenate([np.zeros(0, kind), *(map(np.cumsum, rows) if sums else rows)])


def _width(groups: int) -> np.uint64:
    """How many keys one group of words spans."""
    return np.uint64(-(-(1 << 64) // groups) if groups > 1 else (1 << 64) - 1)


def _open(blob: pa.Scalar) -> Segment:
    rows = unpacked(blob)
    words = split_words(rows["text"])
    hashes = word_hashes(words)
    n_words = np.diff(words.first)
    # One more token after the words of each text.
    at = words.first[1:] + np.arange(len(n_words))
    all_hashes = np.zeros(len(hashes) + len(n_words), np.uint64)
    real = np.ones(len(all_hashes), bool)
    real[at] = False
    all_hashes[real] = hashes
    codes, keys = pd.factorize(all_hashes)
    token = np.zeros(len(keys), np.int64)
    token[codes[::-1]] = np.arange(len(codes))[::-1]
    order = np.argsort(keys)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    token = token[order]
    ends = ~real[token]
    word = np.where(ends, 0, token - np.searchsorted(at, token))
    starts = np.where(ends, 0, words.starts[word] if len(hashes) else 0)
    size = np.where(ends, 0, words.ends[word] - starts if len(hashes) else 0)
    letters = np.full(int(size.sum()) + len(size), WORD_END, np.uint8)
    place = np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)
    letters[place] = words.data[np.repeat(starts - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))]
    letters[np.cumsum(size + 1)[ends] - 1] = TEXT_END
    return Segment(rows["doc_id"], np.asarray(rows["held_out"]), n_words + 1, rank[codes], keys[order], letters, size + 1)


def store_segments(docs: DataFrame, held_out: Column) -> DataFrame:
    """Rows of ``segment`` and ``docs``, a compressed batch of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in enumerate(pieces(batches, "text", 4 << 20)):
            segment = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([packed(piece)])], ["segment", "docs"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return stored(rows.mapInArrow(run, "segment long, docs binary"), "segments", large_rows=True)


def letter_model(segments: DataFrame) -> list[pitman_yor.Level]:
    """The model of letters, learnt from every word of the training documents.

    A word's letters count as often as the word, so it doesn't matter how the corpus is cut into segments.

    Only counts of short letter sequences reach the driver. Their number follows the writing
    systems in the corpus, not its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["docs"]:
                segment = _open(blob)
                code, grams = pd.factorize(pitman_yor.letter_grams(segment.letters, segment.letter_counts))
                count = np.bincount(code, np.repeat(segment.training_counts(), segment.letter_counts), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(grams[count > 0]), pa.array(count[count > 0])], ["gram", "n"])

    counted = segments.select("docs").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counted = counted.sort_values("gram")
    return pitman_yor.fit(counted.gram.to_numpy(), counted.n.to_numpy())


def seat_followers(segments: DataFrame, groups: int) -> DataFrame:
    """Seats the words that follow each word, all followers of one word in the same group.

    For each segment and group, rows have what the segment's pairs and contexts need:
    ``served`` customers of each pair, and ``total`` and ``spare`` of each context. Rows with a
    null segment tell a group of words how many customers (``fewer``) of its ``words`` share
    tables and so don't reach the restaurant of whole words.
    """
    width = _width(groups)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, blob in zip(batch["segment"].to_pylist(), batch["docs"]):
                segment = _open(blob)
                pairs = segment.followers()
                part = (segment.keys // width).astype(np.int64)
                cuts = np.flatnonzero(np.diff(part)) + 1
                parts = part[np.append(0, cuts)]
                inner = np.searchsorted(pairs.before, cuts)
                size = np.bincount(pairs.before, minlength=len(part)).astype(np.int32)
                # Each group gets the keys of its followers once, and for each pair the place among them.
                names, words = zip(*(np.unique(w, return_inverse=True) for w in np.split(pairs.word, inner)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([number] * len(parts), pa.int64()), pa.array(parts.astype(np.int32)),
                    pa.array([_pack(np.diff(k & SHORT_KEY, prepend=np.uint64(0))) for k in np.split(segment.keys, cuts)]),
                    pa.array([_pack(n) for n in np.split(size, cuts)]),
                    pa.array([_pack(np.diff(segment.keys[n] & SHORT_KEY, prepend=np.uint64(0))) for n in names]),
                    pa.array([_pack(w.astype(np.int32)) for w in words]),
                    pa.array([_pack(c) for c in np.split(pairs.counts.astype(np.int32), inner)])],
                    ["segment", "part", "contexts", "sizes", "names", "words", "own"])

    def seat(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("segment")
        contexts, sizes = _joined(group.contexts, np.uint64, sums=True), _joined(group.sizes, np.int32)
        words = np.concatenate([np.cumsum(_unpack(n, np.uint64))[_unpack(w, np.int32)] for n, w in zip(group.names, group.words)])
        names, place = np.unique(contexts, return_inverse=True)
        room = np.repeat(place, sizes)
        _, first, code = np.unique(mixed(names)[room] + words, return_index=True, return_inverse=True)
        customers = np.bincount(code, _joined(group.own, np.int32), len(first)).astype(np.int64)
        room = room[first]
        known, word = np.unique(words[first], return_inverse=True)
        tables, last = pitman_yor.seat_followers(customers, room, word)
        served = (customers - pitman_yor.FOLLOWER_DISCOUNT * tables).astype(np.float32)
        total = (np.bincount(room, customers, len(names)) + pitman_yor.STRENGTH).astype(np.float32)
        spare = (np.bincount(room, tables, len(names)) * pitman_yor.FOLLOWER_DISCOUNT + pitman_yor.STRENGTH).astype(np.float32)
        n_contexts = [int.from_bytes(raw[:8], "little") // 8 for raw in group.contexts]
        n_pairs = [int.from_bytes(raw[:8], "little") // 4 for raw in group.own]
        at, inner = np.cumsum(n_contexts)[:-1], np.cumsum(n_pairs)[:-1]
        answers = pd.DataFrame({"segment": group.segment.astype("Int64"), "part": group.part, "served": [_pack(x) for x in np.split(served[code], inner)],
                                "total": [_pack(x) for x in np.split(total[place], at)], "spare": [_pack(x) for x in np.split(spare[place], at)],
                                "words": None, "fewer": None})
        fewer = np.bincount(word, customers - last, len(known)).astype(np.int64)
        known, fewer = known[fewer > 0], fewer[fewer > 0]
        part = (known // width).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part)) + 1
        parts = part[np.append(0, cuts)] if len(part) else part
        told = pd.DataFrame({"segment": pd.array([None] * len(parts), "Int64"), "part": parts, "served": None, "total": None, "spare": None,
                             "words": [_pack(x) for x in np.split(known, cuts)][: len(parts)], "fewer": [_pack(x) for x in np.split(fewer, cuts)][: len(parts)]})
        return pd.concat([answers, told], ignore_index=True) if len(told) else answers

    asked = segments.mapInArrow(ask, "segment long, part int, contexts binary, sizes binary, names binary, words binary, own binary")
    return asked.groupBy("part").applyInPandas(
        seat, "segment long, part int, served binary, total binary, spare binary, words binary, fewer binary")


def seat_words(segments: DataFrame, followers: DataFrame, letters: Broadcast, groups: int) -> DataFrame:
    """For each segment and group of words, training counts and seating of each word over all segments.

    Rows have ``segment``, ``part``, and ``counts`` and ``served`` in the order of the segment's
    words. One row more for each group, with a null segment, has its ``distinct`` words and all
    their ``total``, and the ``customers`` and ``tables`` of the restaurant of whole words.
    """
    width = _width(groups)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, blob in zip(batch["segment"].to_pylist(), batch["docs"]):
                segment = _open(blob)
                part = (segment.keys // width).astype(np.int64)
                cuts = np.flatnonzero(np.diff(part)) + 1
                parts = part[np.append(0, cuts)]
                spelt = pitman_yor.log_probabilities(letters.value, segment.letters, segment.letter_counts).clip(-60000).astype(np.float16)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number] * len(parts), pa.int64()), pa.array(parts.astype(np.int32)),
                    pa.array([_pack(np.diff(k, prepend=np.uint64(0))) for k in np.split(segment.keys, cuts)]),
                    pa.array([_pack(c.astype(np.int64)) for c in np.split(segment.training_counts(), cuts)]),
                    pa.array([_pack(x) for x in np.split(spelt, cuts)])], ["segment", "part", "keys", "own", "spelt"])

    def seat(group: pd.DataFrame) -> pd.DataFrame:
        told, group = group[group.segment.isna()], group[group.segment.notna()].sort_values("segment")
        keys, first, code = np.unique(_joined(group["keys"], np.uint64, sums=True), return_index=True, return_inverse=True)
        totals = np.bincount(code, _joined(group.own, np.int64), len(keys)).astype(np.int64)
        customers = totals.copy()
        np.subtract.at(customers, np.searchsorted(keys & SHORT_KEY, _joined(told["keys"], np.uint64)), _joined(told.own, np.int64))
        tables = pitman_yor.seat_words(customers, _joined(group.spelt, np.float16)[first].astype(float), groups)
        served = (customers - pitman_yor.WORD_DISCOUNT * tables).astype(np.float32)
        cuts = np.cumsum([int.from_bytes(raw[:8], "little") // 8 for raw in group["keys"]])[:-1]
        rows = pd.DataFrame({"segment": group.segment.astype("Int64"), "part": group.part, "distinct": 0, "total": 0, "customers": 0, "tables": 0.0,
                             "counts": [_pack(c) for c in np.split(totals[code], cuts)], "served": [_pack(c) for c in np.split(served[code], cuts)]})
        whole = pd.DataFrame({"segment": pd.array([None], "Int64"), "part": group.part.iloc[:1].to_numpy(), "counts": [None], "served": [None],
                              "distinct": [int((totals > 0).sum())], "total": [int(totals.sum())], "customers": [int(customers.sum())], "tables": [float(tables.sum())]})
        return pd.concat([rows, whole], ignore_index=True)

    asked = segments.mapInArrow(ask, "segment long, part int, keys binary, own binary, spelt binary")
    told = followers.filter("segment is null").select("segment", "part", F.col("words").alias("keys"), F.col("fewer").alias("own"), F.lit(None).cast("binary").alias("spelt"))
    return asked.unionByName(told).groupBy("part").applyInPandas(
        seat, "segment long, part int, counts binary, served binary, distinct long, total long, customers long, tables double")


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per document, the log10 probability of its text under both models.

    Tokens are words (runs of anything but ASCII white space, ASCII capitals as small letters)
    and one end of text. ``held_out`` (a condition on the documents) keeps a document from
    teaching the models. Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met
    in training), ``train_tokens``, ``base_score`` (word counts, one added to each), ``score``
    (the Pitman-Yor model) and ``perplexity`` of a token under it. Null texts count as empty:
    the end alone. Without training documents every byte is equally likely.
    """
    segments = store_segments(docs, held_out)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = LEAST_GROUPS + size // BYTES_PER_GROUP
    letters = docs.sparkSession.sparkContext.broadcast(letter_model(segments))
    followers = stored(seat_followers(segments, groups), "followers")
    words = stored(seat_words(segments, followers, letters, groups), "words")
    distinct, total, customers, tables = (x or 0 for x in words.filter("segment is null").agg(
        F.sum("distinct"), F.sum("total"), F.sum("customers"), F.sum("tables")).first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob, of_words, of_pairs in zip(batch["docs"], batch["of_words"].to_pylist(), batch["of_pairs"].to_pylist()):
                segment = _open(blob)
                pairs = segment.followers()
                count = _joined([a["counts"] for a in of_words], np.int64)
                base = np.log10((count + 1) / (total + distinct + 1))
                spelt = pitman_yor.log_probabilities(letters.value, segment.letters, segment.letter_counts)
                alone = pitman_yor.backed_off(_joined([a["served"] for a in of_words], np.float32), pitman_yor.STRENGTH + pitman_yor.WORD_DISCOUNT * tables,
                                              customers + pitman_yor.STRENGTH, spelt)
                served, spare, sums = (_joined([a[c] for a in of_pairs], np.float32) for c in ("served", "spare", "total"))
                after = pitman_yor.backed_off(served, spare[pairs.before], sums[pairs.before], alone[pairs.word])
                at = np.cumsum(segment.lengths) - segment.lengths
                score = np.add.reduceat(after[pairs.codes], at)
                yield pa.RecordBatch.from_arrays([
                    segment.doc_ids, pa.array(segment.held_out), pa.array(segment.lengths),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64)[segment.codes], at)),
                    pa.array(np.full(len(at), total, np.int64)), pa.array(np.add.reduceat(base[segment.codes], at)), pa.array(score),
                    pa.array(10 ** np.minimum(-score / segment.lengths, 300)),
                ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    def by_segment(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.filter("segment is not null").groupBy("segment").agg(F.array_sort(F.collect_list(F.struct("part", *columns))).alias(name))

    answered = (segments.join(by_segment(words, "of_words", "counts", "served"), "segment")
                .join(by_segment(followers, "of_pairs", "served", "total", "spare"), "segment"))
    return answered.select("docs", "of_words", "of_pairs").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
