"""Encoding texts with a byte-level BPE vocabulary by way of their repeated units.

Such tokenizers first cut a text at white space and between letters and marks, and never
merge across a cut. A text can therefore be cut into units (a word with the blank before it,
a full stop, a line break) that encode on their own, and each distinct unit has to be encoded
once only. A Python worker remembers
the units it meets first, up to a limit, for all its later batches; beyond the limit units
are encoded again in each batch that has them, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tidewater.llm.common import ranges
from tidewater.llm.words import Words, split_words, word_hashes

REMEMBERED_UNITS = 1_200_000
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,!?;:|")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True

# White space outside ASCII, as UTF-8.
_WIDE_SPACE = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

# Encodes distinct units: all their ids in one array, and the number of ids of each.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def split_units(texts: pa.Array) -> Words:
    """Cuts before every run of white space, after a run that is one character but no blank, and
    between an ASCII letter and a mark."""
    whole = split_words(texts, b"", lower=False)
    data = whole.data
    space = np.zeros(len(data) + 1, bool)
    space[:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    raw = data.tobytes()
    if not raw.isascii():
        for found in _WIDE_SPACE.finditer(raw):
            space[found.start() : found.end()] = True
    edge = whole.offsets[:-1][np.diff(whole.offsets) > 0]
    cut = space[:-1].copy()
    cut[1:] &= ~space[:-2]
    alone = np.flatnonzero(cut & (data != 32) & (data < 128) & ~space[1:]) + 1
    cut[alone[alone < len(data)]] = True
    cut[edge] = True
    cut[1:] |= _MARKS[data[1:]] & _LETTERS[data[:-1]]
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return Words(data, starts, ends, np.searchsorted(starts, whole.offsets), whole.offsets)


class Encoded(NamedTuple):
    ids: np.ndarray
    bounds: np.ndarray  # text i has ids[bounds[i]:bounds[i + 1]]


class UnitEncoder:
    """Encodes batches of texts with ``encode`` for units not met before."""

    def __init__(self, encode: Encoder, limit: int = REMEMBERED_UNITS):
        self.encode, self.limit = encode, limit
        # Hashes of the remembered units in order, and their numbers; the last entry is none.
        self.keys, self.numbers = np.array([2**64 - 1], np.uint64), np.array([-1], np.int32)
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> Encoded:
        units = split_units(texts)
        code, distinct = pd.factorize(word_hashes(units))
        first = np.zeros(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        at = np.searchsorted(self.keys, distinct)
        number = np.where(self.keys[at] == distinct, self.numbers[at], -1)
        new = np.flatnonzero(number < 0)
        number[new] = len(self.counts) + np.arange(len(new))
        raw = units.data.tobytes()
        found = self.encode([raw[a:b] for a, b in zip(units.starts[first[new]].tolist(), units.ends[first[new]].tolist())])
        ids, counts = (np.concatenate([old, more.astype(np.int32)]) for old, more in zip((self.ids, self.counts), found))
        if len(counts) <= self.limit:
            order = new[np.argsort(distinct[new])]
            self.keys = np.insert(self.keys, at[order], distinct[order])
            self.numbers = np.insert(self.numbers, at[order], number[order])
            self.ids, self.counts = ids, counts
        per_unit = number[code]
        starts = np.cumsum(counts, dtype=np.int64) - counts
        total = np.concatenate([[0], np.cumsum(counts[per_unit], dtype=np.int64)])
        return Encoded(ids[ranges(starts[per_unit], counts[per_unit])], total[units.first])
