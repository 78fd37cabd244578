"""Simple-8b: numbers packed into 64-bit words, as many per word as their size allows.

The top four bits of a word select how many numbers it holds and in how many bits each;
the other 60 bits hold them, the first in the lowest bits. Numbers of more than 60 bits
are escaped: a word that says so, then the number as it is. Packing starts anew every
``BLOCK`` numbers and the word at which each block starts is kept, so that all blocks can
be read at once or on their own.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.common import ranges

BLOCK = 1024
ESCAPE = 0
# By selector: numbers in a word, and bits of each. 0 is the escape, 1 is a row of zeros.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int8)
    rest = values.copy()
    for step in (32, 16, 8, 4, 2, 1):
        high = rest >> np.uint64(step) > 0
        out[high] += step
        rest[high] >>= np.uint64(step)
    return out + (rest > 0)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``values`` (unsigned 64-bit), and the first word of each block."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = values.astype(np.uint64)
    size, index = _bit_lengths(values), np.arange(n)
    end = np.minimum((index // BLOCK + 1) * BLOCK, n)
    best = np.full(n, ESCAPE, np.int8)
    for selector in range(len(COUNTS) - 1, 0, -1):
        fits = size <= WIDTHS[selector]
        seen = np.concatenate([[0], np.cumsum(fits, dtype=np.int32)])
        at = np.flatnonzero(fits)
        to = np.minimum(at + COUNTS[selector], end[at])
        best[at[seen[to] - seen[at] == to - at]] = selector
    # All blocks advance together, a word at a time.
    at = np.arange(0, n, BLOCK)
    stop, number = end[at], np.arange(len(at))
    places, blocks = [], []
    while len(at):
        places.append(at)
        blocks.append(number)
        at = at + COUNTS[best[at]]
        open_ = at < stop
        at, stop, number = at[open_], stop[open_], number[open_]
    place = np.sort(np.concatenate(places))
    selector = best[place].astype(np.int64)
    held = np.minimum(COUNTS[selector], end[place] - place)
    slot = ranges(np.zeros(len(place), np.int64), held)
    word_of = np.repeat(np.arange(len(place)), held)
    plain = (selector != ESCAPE)[word_of]
    shift = (slot * WIDTHS[selector][word_of])
    bits = np.where(plain, values << np.where(plain, shift, 0).astype(np.uint64), np.uint64(0))
    packed = np.bitwise_or.reduceat(bits, np.cumsum(held) - held) | selector.astype(np.uint64) << np.uint64(60)
    escaped = selector == ESCAPE
    position = np.arange(len(place)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(place) + int(escaped.sum()), np.uint64)
    words[position] = packed
    words[position[escaped] + 1] = values[place[escaped]]
    return words, position[np.searchsorted(place, np.arange(0, n, BLOCK))]


def decode(words: np.ndarray, block_starts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers whose blocks start at the given words; all blocks at once."""
    if not n:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selector == ESCAPE).any():
        # What follows an escape is data; in a row of escape-like words every other one is.
        maybe = np.flatnonzero(selector == ESCAPE)
        new = np.ones(len(maybe), bool)
        new[1:] = np.diff(maybe) > 1
        new |= np.isin(maybe, block_starts)
        index = np.arange(len(maybe))
        real = maybe[(index - np.maximum.accumulate(np.where(new, index, 0))) % 2 == 0]
        raw[real + 1] = True
    head = np.flatnonzero(~raw)
    selector = selector[head]
    counts = COUNTS[selector]
    # The last word of a block may have room for more numbers than the block has.
    block = np.searchsorted(block_starts, head, "right") - 1
    before = np.cumsum(counts) - counts
    before -= before[np.searchsorted(head, block_starts)][block]
    counts = np.minimum(counts, np.minimum(BLOCK, n - block * BLOCK) - before)
    target = np.cumsum(counts) - counts
    out = np.zeros(n, np.uint64)
    for s in np.unique(selector):
        at = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[target[at]] = words[head[at] + 1]
        elif WIDTHS[s]:
            slot = ranges(np.zeros(len(at), np.int64), counts[at])
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            out[ranges(target[at], counts[at])] = np.repeat(words[head[at]], counts[at]) >> (slot * WIDTHS[s]).astype(np.uint64) & mask
    return out
