"""A hierarchical Pitman-Yor model of words and their letters.

Every context of up to ``ORDER`` letters is a restaurant whose customers are the letters
that followed it. Its tables send one customer each to the restaurant of the context without
its first letter, which all such contexts share; the last parent has no context, and behind
it all 256 byte values are alike. How many tables serve each letter is sampled by Gibbs
sweeps: the customers of one letter leave their restaurant and are seated anew while all
others stay. Shares and weights are averaged over the later sweeps.

Above the letters stands one restaurant of whole words, whose new tables are spelt letter by
letter. Above it, every word is the context of a restaurant of its own, whose customers are
the words that followed it; its new tables send one customer each to the restaurant of whole
words. So the words before count where the corpus knows them, and an unknown word is spelt.

Counts are all the model needs of a corpus. Rows of customers who join served tables are
skipped in one draw, so the steps of a sweep follow the logarithm of the customers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

ORDER = 4
# From the restaurant without context to the longest: the more context, the rarer a repeat.
DISCOUNTS = (0.1, 0.3, 0.5, 0.6, 0.7)
WORD_DISCOUNT = 0.7
FOLLOWER_DISCOUNT = 0.8
STRENGTH = 1.0


class Level(NamedTuple):
    """Restaurants of one context length."""

    letters: np.ndarray  # sorted context and letter
    shares: np.ndarray  # probability by own tables
    contexts: np.ndarray  # sorted contexts
    parents: np.ndarray  # weight of the parent's probability


def letter_grams(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each letter of each word with the ``ORDER`` letters before it, packed in a number.

    ``data`` has the words one after another, each ending with its own end mark. Before a
    word stand blanks, not the word before it.
    """
    start = np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.arange(len(data))
    grams = data.astype(np.int64)
    for back in range(1, ORDER + 1):
        inside = place - back >= start
        grams |= np.where(inside, data[np.maximum(place - back, 0)], 32).astype(np.int64) << 8 * back
    return grams


def _seat(customers: np.ndarray, parent: np.ndarray, others: np.ndarray, discount: float, chance: np.random.Generator) -> np.ndarray:
    """Tables of each letter after its customers come in one by one.

    ``parent`` is the letter's probability in the parent and ``others`` the tables of the other
    letters. How many customers join served tables until the next ones are opened is drawn
    at once; where a letter has many tables, several are opened per draw.
    """
    tables, seated = np.ones(len(customers), np.int64), np.ones(len(customers))
    active = np.flatnonzero(customers > 1)
    while len(active):
        t, n = tables[active], seated[active]
        weight = parent[active] * (STRENGTH + discount * (others[active] + t))
        step = np.maximum(1, t // 8)
        # With few customers each is drawn by itself; the power law holds for many.
        few = n < 8
        joins = few & (chance.random(len(active)) * (n - discount * t + weight) >= weight)
        wait = np.exp(np.minimum(chance.gamma(step) / weight, 50))
        seated[active] = np.floor(np.where(few, n, discount * t + (n - discount * t) * wait)) + step
        opens = ~joins & (seated[active] <= customers[active])
        tables[active[opens]] += step[opens]
        active = active[seated[active] < customers[active]]
    return tables


def fit(grams: np.ndarray, counts: np.ndarray, sweeps: int = 12, burn_in: int = 4, seed: int = 1) -> list[Level]:
    """Levels from no context to ``ORDER`` letters, learnt from counted :func:`letter_grams`."""
    chance = np.random.default_rng(seed)
    keys = [np.unique(grams & (1 << 8 * (order + 1)) - 1) for order in range(ORDER + 1)]
    up = [None, *(np.searchsorted(keys[o - 1], keys[o] & (1 << 8 * o) - 1) for o in range(1, ORDER + 1))]
    contexts, room = zip(*(np.unique(k >> 8, return_inverse=True) for k in keys))
    tables = [np.ones(len(k), np.int64) for k in keys]
    shares, parents = [np.zeros(len(k)) for k in keys], [np.zeros(len(c)) for c in contexts]
    top = np.bincount(np.searchsorted(keys[-1], grams), counts, len(keys[-1])).astype(np.int64)
    for sweep in range(sweeps):
        customers = [*(np.bincount(up[o + 1], tables[o + 1], len(keys[o])).astype(np.int64) for o in range(ORDER)), top]
        above = np.full(len(keys[0]), 1 / 256)
        for order in range(ORDER + 1):
            above = above if order == 0 else probability[up[order]]
            discount = DISCOUNTS[order]
            held = np.bincount(room[order], tables[order], len(contexts[order]))
            others = held[room[order]] - tables[order]
            tables[order] = np.minimum(_seat(customers[order], above, others, discount, chance), customers[order])
            held = np.bincount(room[order], tables[order], len(contexts[order]))
            total = np.bincount(room[order], customers[order], len(contexts[order])) + STRENGTH
            own = (customers[order] - discount * tables[order]) / total[room[order]]
            rest = (STRENGTH + discount * held) / total
            probability = own + rest[room[order]] * above
            if sweep >= burn_in:
                shares[order] += own / (sweeps - burn_in)
                parents[order] += rest / (sweeps - burn_in)
    return [Level(*x) for x in zip(keys, shares, contexts, parents)]


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], default)


def log_probabilities(levels: list[Level], data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of each word, end mark included, given as for :func:`letter_grams`."""
    if not len(lengths):
        return np.zeros(0)
    code, grams = pd.factorize(letter_grams(data, lengths))
    chance = np.full(len(grams), 1 / 256)
    for order, level in enumerate(levels):
        key = grams & (1 << 8 * (order + 1)) - 1
        chance = _at(level.letters, level.shares, key, 0.0) + _at(level.contexts, level.parents, key >> 8, 1.0) * chance
    return np.add.reduceat(np.log10(chance)[code], np.cumsum(lengths) - lengths)


def seat_followers(customers: np.ndarray, room: np.ndarray, word: np.ndarray, sweeps: int = 8, burn_in: int = 3, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Tables of each follower in the restaurant of the word before it: their mean and the last sample.

    ``room`` numbers the restaurants and ``word`` the followers. The restaurants given, a random
    part of all, also stand for their parent: a word's probability there is its share of tables.
    """
    chance = np.random.default_rng(seed)
    tables, mean = np.minimum(customers, 1), np.minimum(customers, 1).astype(float)
    several = np.flatnonzero(customers > 1)
    if not len(several):
        return mean, tables
    mean[several] = 0
    for sweep in range(sweeps):
        parent = np.bincount(word, tables)[word[several]] / tables.sum()
        others = np.bincount(room, tables)[room[several]] - tables[several]
        tables[several] = np.minimum(_seat(customers[several], parent, others, FOLLOWER_DISCOUNT, chance), customers[several])
        if sweep >= burn_in:
            mean[several] += tables[several] / (sweeps - burn_in)
    return mean, tables


def seat_words(customers: np.ndarray, letters: np.ndarray, parts: int, sweeps: int = 8, burn_in: int = 3, seed: int = 1) -> np.ndarray:
    """Mean tables of each word in the restaurant of whole words, of which one of ``parts`` random parts is given.

    ``letters`` are the :func:`log_probabilities` of the words. The other parts are taken to hold as many tables.
    """
    chance = np.random.default_rng(seed)
    tables, mean = np.minimum(customers, 1), np.minimum(customers, 1).astype(float)
    several = np.flatnonzero(customers > 1)
    mean[several] = 0
    for sweep in range(sweeps if len(several) else 0):
        others = parts * tables.sum() - tables[several]
        tables[several] = np.minimum(_seat(customers[several], 10.0 ** letters[several], others, WORD_DISCOUNT, chance), customers[several])
        if sweep >= burn_in:
            mean[several] += tables[several] / (sweeps - burn_in)
    return mean


def backed_off(served: np.ndarray, spare: np.ndarray | float, total: np.ndarray | float, parent: np.ndarray) -> np.ndarray:
    """Log10 probability in a restaurant: ``served`` of its ``total`` by own tables, ``spare`` by the parent.

    ``parent`` has log10 probabilities, which may be too small for a float by themselves.
    """
    own = np.log(served, out=np.full(len(served), -np.inf), where=served > 0)
    return (np.logaddexp(own, np.log(spare) + parent * np.log(10)) - np.log(total)) / np.log(10)
