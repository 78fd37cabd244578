"""Splitting whole batches of texts into words at once, on the bytes of an Arrow column.

A word is a longest run of bytes that are not separators. Every operator that counts,
hashes or compares words reads them through :func:`split_words`, so all agree on what
a word is. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
# Everything in ASCII but digits and letters; bytes of other characters belong to words.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_UPPER = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C13)
# Above this many bytes, different words can be made up that a sum of powers can't tell apart.
_LONG_WORD = 64
# Inverse of the base modulo 2**64.
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words(NamedTuple):
    """Words of a batch: byte ranges in ``data``, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than texts: text i has words first[i]..first[i+1]-1
    offsets: np.ndarray  # byte range of each text in data, likewise


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of one piece take about ``max_bytes``.

    Texts are never cut: a longer one is a piece of its own.
    """
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        at, total = 0, np.cumsum(size)
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[_UPPER] += 32
        data = table[data]
    apart = np.zeros(256, bool)
    apart[np.frombuffer(separators, np.uint8)] = True
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = apart[data]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begin = ~gap[1:-1] & gap[:-2]
    begin[edge] = ~gap[1:-1][edge]
    end = ~gap[1:-1] & gap[2:]
    end[edge - 1] = ~gap[1:-1][edge - 1]
    starts = np.flatnonzero(begin)
    return Words(data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets), offsets)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return letters, np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit number per word that depends on its bytes only, alike in every task."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    letters, up, down = _powers(1 << max(20, int(len(words.data) - 1).bit_length()))
    weighed = letters[words.data] * up[: len(words.data)]
    total = np.zeros(len(weighed) + 1, np.uint64)
    np.cumsum(weighed, out=total[1:])
    hashes = mixed((total[words.ends] - total[words.starts]) * down[words.starts])
    long_words = np.flatnonzero(words.ends - words.starts > _LONG_WORD)
    if len(long_words):
        data = memoryview(np.ascontiguousarray(words.data))
        bounds = zip(words.starts[long_words].tolist(), words.ends[long_words].tolist())
        hashes[long_words] = np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in bounds], np.uint64)
    return hashes


def hashes_of(texts: list[str], separators: bytes = WHITE_SPACE, lower: bool = True) -> list[np.ndarray]:
    """The word hashes of each of a few texts."""
    words = split_words(pa.array(texts, pa.string()), separators, lower)
    hashes = word_hashes(words)
    return [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
