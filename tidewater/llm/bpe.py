"""Byte-level BPE encoding and decoding with a hierarchical-bitmap queue of merge ranks.

The pieces of all texts of a batch are merged together. Their bytes form linked lists; for
each merge rank a bucket holds the positions where that merge is possible, and a bitmap of
three levels tells the lowest rank whose bucket is not empty by finding the first set bit.
Taking a bucket merges all its positions at once, so a piece of a million characters costs
as many steps as it has ranks, not as it has characters. Positions that earlier merges have
changed are stale and skipped.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewater.llm.common import ranges
from tidewater.llm.units import UnitEncoder
from tidewater.llm.words import pieces

# The split pattern of the vocabulary: contractions, words, numbers, marks, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_MERGE = np.int64(1 << 40)


class RankQueue:
    """Buckets of positions by rank, with a three-level bitmap over the ranks."""

    def __init__(self) -> None:
        self.buckets: defaultdict[int, list] = defaultdict(list)
        self.levels: list[defaultdict[int, int]] = [defaultdict(int) for _ in range(3)]

    def push(self, rank: int, positions) -> None:
        self.buckets[rank].append(positions)
        for level in self.levels:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with positions, and those positions in ascending order."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return None
            rank = rank << 6 | (word & -word).bit_length() - 1
        found = self.buckets.pop(rank)
        at = rank
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class Vocabulary:
    """Tokens with their ranks, read from lines of base64 token and rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.tokens: list[bytes] = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        get = self.ranks.get
        pairs = [(left << 32 | right, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                 if (left := get(token[:i])) is not None and (right := get(token[i:])) is not None]
        keys, ranks = np.array(pairs, np.int64).T
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], NO_MERGE << 20), np.append(ranks[order], NO_MERGE)
        # Lowest rank of a merge that a token takes part in: if it is above the token's own,
        # merging all places of one rank at once equals merging them from left to right.
        self.next_rank = np.full(len(self.tokens), NO_MERGE)
        np.minimum.at(self.next_rank, keys >> 32, ranks)
        np.minimum.at(self.next_rank, keys & 0xFFFFFFFF, ranks)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbol)
        word = np.repeat(np.arange(len(words)), lengths)
        # One place more at the end stands for "none": it has no symbol and never merges.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        last = np.cumsum(lengths)[lengths > 0] - 1
        after[last] = n
        before[np.cumsum(lengths)[lengths > 0] - lengths[lengths > 0]] = n
        symbol, alive = np.append(symbol, 0x7FFFFFFF), np.ones(n + 1, bool)
        rank = np.full(n + 1, NO_MERGE)
        rank[:n] = self.rank_of(symbol[:n], symbol[after[:n]])
        queue = RankQueue()

        def add(positions: np.ndarray) -> None:
            found = rank[positions]
            positions, found = positions[found < NO_MERGE], found[found < NO_MERGE]
            order = np.argsort(found, kind="stable")
            positions, found = positions[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for r, part in zip(found[np.append(0, cuts)].tolist() if len(found) else [], np.split(positions, cuts)):
                queue.push(r, part)

        add(np.arange(n))
        while (got := queue.pop()) is not None:
            r, at = got
            at = at[rank[at] == r]
            if not len(at):
                continue
            # In a run like aaaa every other pair overlaps the one before it.
            overlaps = np.zeros(len(at), bool)
            overlaps[1:] = after[at[:-1]] == at[1:]
            index = np.arange(len(at))
            taken = (index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0
            if self.next_rank[r] < r:
                # A merge may open one of lower rank beside it, which then comes first: in each word, stop there.
                left = at[taken]
                following = after[after[left]]
                preceding = symbol[before[left]]
                preceding[1:][following[:-1] == left[1:]] = r
                opens = left[(self.rank_of(r, symbol[following]) < r) | (self.rank_of(preceding, np.int64(r)) < r)]
                if len(opens):
                    words_at, first = np.unique(word[opens], return_index=True)
                    place = np.minimum(np.searchsorted(words_at, word[at]), len(words_at) - 1)
                    waits = (words_at[place] == word[at]) & (at > opens[first][place])
                    if waits.any():
                        queue.push(r, at[waits])
                    taken &= ~waits
            at = at[taken]
            right = after[at]
            symbol[at] = r
            alive[right] = False
            rank[right] = NO_MERGE
            after[at] = after[right]
            before[after[at]] = at
            previous = before[at]
            changed = np.concatenate([at, previous[previous < n]])
            rank[changed] = self.rank_of(symbol[changed], symbol[after[changed]])
            add(np.unique(changed))
        alive = alive[:n]
        return symbol[:n][alive], np.bincount(word[alive], minlength=len(words))

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Splits each unit by the pattern and merges every distinct match once."""
        number: dict[str, int] = {}
        found = [[number.setdefault(m, len(number)) for m in _split().findall(u.decode())] for u in units]
        words = [w.encode() for w in number]
        ids, counts = self.merge(words)
        starts = np.cumsum(counts) - counts
        for i, w in enumerate(words):
            # A match that is a token itself is that token, whatever its merges would give.
            if counts[i] > 1 and w in self.ranks:
                ids[starts[i]], counts[i] = self.ranks[w], 1
        per_unit = np.fromiter(map(len, found), np.int64, len(found))
        order = np.fromiter((i for x in found for i in x), np.int64, int(per_unit.sum()))
        total = np.concatenate([[0], np.cumsum(counts[order])])
        ends = np.cumsum(per_unit)
        return ids[ranges(starts[order], counts[order])], total[ends] - total[ends - per_unit]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(1)
def _split() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(2)
def encoder(path: str) -> UnitEncoder:
    return UnitEncoder(vocabulary(path).encode_units)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text without special tokens.

    Null and empty texts have no ids. ``ranks_path`` is a file that every executor has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 2 << 20):
            got = encoder(ranks_path)(piece["text"])
            ids = pa.ListArray.from_arrays(pa.array(got.bounds.astype(np.int32)), pa.array(got.ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``text`` as bytes from ``ids``; null ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = vocabulary(ranks_path).decode
        for batch in batches:
            texts = [decode(np.asarray(x.values)) if x.is_valid else b"" for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes each text and decodes its ids again, and returns digests of both.

    ``n_tokens``; ``ids_sha256`` of the ids as little-endian unsigned 32-bit numbers;
    ``decoded_sha256`` of the decoded bytes, which equal the text. One pass over the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, digest = vocabulary(ranks_path).decode, hashlib.sha256
        for piece in pieces(batches, "text", 2 << 20):
            got = encoder(ranks_path)(piece["text"])
            per_text = np.split(got.ids, got.bounds[1:-1])
            yield pa.RecordBatch.from_arrays([
                piece["doc_id"], pa.array(np.diff(got.bounds)),
                pa.array([digest(x.astype("<u4").tobytes()).hexdigest() for x in per_text]),
                pa.array([digest(decode(x)).hexdigest() for x in per_text]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
