"""Names of passages by recompression: equal passages get equal names in any context.

A text's words are symbols. In each round, runs of one symbol become a symbol, and then
neighbours of which the first is a left symbol and the second a right one become a symbol;
the side is a bit of the symbol's hash in that round. A new symbol is named by a hash of
what it stands for, so every task gives equal runs and pairs the same name without asking.

What a passage turns into depends on its surroundings at its two ends only. Inside, where no
neighbour from outside can join in, its symbols are those of any equal passage. The name of
a passage is the widest of these inner symbols in the last round that leaves any. So a name that
stands in one place only shows that the passages around it are repeated nowhere.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.words import mixed

ROUNDS = 4
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class RangeHashes:
    """Hashes of any stretches of a row of symbols, from running sums."""

    def __init__(self, symbols: np.ndarray):
        up, self.down = np.full(len(symbols) + 1, _BASE), np.full(len(symbols) + 1, _INVERSE)
        up[0] = self.down[0] = 1
        self.down = np.multiply.accumulate(self.down)
        self.total = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * np.multiply.accumulate(up)[:-1], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.down[start])


def compress(symbols: np.ndarray, text: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One round: the new symbols and their texts, the run of each old symbol, the new symbol
    of each run, and whether a run's symbol is a right one."""
    begins = np.ones(len(symbols), bool)
    begins[1:] = (symbols[1:] != symbols[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(begins)
    length = np.diff(np.append(head, len(symbols))).astype(np.uint64)
    runs, text = symbols[head], text[head]
    long_ = length > 1
    runs[long_] = mixed(runs[long_] + length[long_] * _BASE)
    right = (mixed(runs + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(runs), bool)
    joins[1:] = ~right[:-1] & right[1:] & (text[1:] == text[:-1])
    second = np.flatnonzero(joins)
    pairs = runs.copy()
    pairs[second - 1] = mixed(runs[second - 1] * _BASE + runs[second])
    return pairs[~joins], text[~joins], np.cumsum(begins) - 1, np.cumsum(~joins) - 1, right


def _largest(scores: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The largest score in each range ``low <= place < high``; no range is empty."""
    level = np.frexp((high - low).astype(float))[1] - 1
    found, table = np.zeros(len(low), np.uint64), scores
    for k in range(int(level.max(initial=-1)) + 1):
        # Here table[i] is the largest of the 2**k scores from i on.
        at = np.flatnonzero(level == k)
        found[at] = np.maximum(table[low[at]], table[high[at] - (1 << k)])
        table = np.maximum(table[: -(1 << k)], table[1 << k :])
    return found


def passage_names(symbols: np.ndarray, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A name for each passage of ``length`` symbols beginning at ``starts``: its widest inner symbol.

    ``text`` is the text of each symbol; no passage may run into another text. Neighbouring passages
    mostly share their name, so a text has far fewer names than passages.
    """
    low, high, open_ = starts.copy(), starts + length, np.arange(len(starts))
    names, width = np.zeros(len(starts), np.uint64), np.ones(len(symbols), np.int64)
    for turn in range(ROUNDS):
        # How many words a symbol stands for comes first, then its hash.
        scores = np.minimum(width, 63).astype(np.uint64) << np.uint64(58) | mixed(symbols) >> np.uint64(6)
        if turn == ROUNDS - 1:
            names[open_] = _largest(scores, low, high)
            break
        symbols, text, run_of, pair_of, right = compress(symbols, text, turn)
        width = np.bincount(pair_of[run_of], width, len(symbols)).astype(np.int64)
        # The runs at both ends may go on outside; what is then first or last may pair up.
        inner_low, inner_high = run_of[low] + 1, run_of[high - 1]
        inside = inner_low < inner_high
        inner_low[inside] += right[inner_low[inside]]
        inner_high[inside] -= ~right[inner_high[inside] - 1]
        inside &= inner_low < inner_high
        last = ~inside  # this round is the last one that leaves anything of them
        names[open_[last]] = _largest(scores, low[last], high[last])
        low, high, open_ = pair_of[inner_low[inside]], pair_of[inner_high[inside] - 1] + 1, open_[inside]
        if not len(open_):
            break
    return names
