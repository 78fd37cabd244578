"""Hashed character n-grams of whole batches of texts.

N-grams run over bytes of lower-case letters and digits; everything else counts as a
blank, rows of blanks as one, so the edges of words take part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewater.llm.words import NOT_ALPHANUMERIC, split_words

_FACTOR = np.uint32(0x9E3779B1)


def ngrams(texts: pa.Array, sizes: tuple[int, ...], hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, repeats included, with the text each belongs to."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    # A blank before and after each text, and one for each byte that is no word.
    n = len(words.offsets) - 1
    inside = np.zeros(len(words.data) + 1, np.int32)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    text_of = np.repeat(np.arange(n), np.diff(words.offsets))
    data = np.full(len(words.data) + 2 * n, 32, np.uint8)
    place = np.arange(len(words.data)) + 2 * text_of + 1
    data[place] = np.where(np.cumsum(inside[:-1]) > 0, words.data, 32)
    # Of several blanks in a row only the last stays.
    keep = np.ones(len(data), bool)
    keep[:-1] = (data[:-1] != 32) | (data[1:] != 32)
    owner = np.repeat(np.arange(n), np.diff(words.offsets) + 2)[keep]
    data = data[keep].astype(np.uint32)
    rolling, grams, owners = np.zeros(len(data), np.uint32), [], []
    for size in range(1, max(sizes) + 1):
        rolling = rolling[: len(data) - size + 1] * _FACTOR + data[size - 1 :] + np.uint32(7)
        if size in sizes and len(rolling):
            hashed = (rolling ^ rolling >> np.uint32(15)) * np.uint32(0x85EBCA77)
            whole = owner[: len(rolling)] == owner[size - 1 :]
            grams.append((hashed >> np.uint32(32 - hash_bits)).astype(np.int64)[whole])
            owners.append(owner[: len(rolling)][whole])
    return np.concatenate([np.zeros(0, np.int64), *grams]), np.concatenate([np.zeros(0, np.int64), *owners])
