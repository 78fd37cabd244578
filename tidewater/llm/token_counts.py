"""Token counts of texts without storing or moving their tokens.

For tokenizers that drop white space. White space then parts a text into units that are encoded
on their own, so a text's count is the sum over its units. Two tables give the count of a unit:

1. a table of frequent words, the same for every task: the words that the vocabulary holds whole.
   Its size is bounded by the vocabulary, whatever the corpus;
2. a table that each Python worker fills with the other units it meets.

Only what neither table knows is given to the tokenizer. Nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewater.llm.words import Words, hashes_of, pieces, split_words, word_hashes

UNITS_AT_ONCE = 20_000
_MARK = np.zeros(256, bool)
_MARK[list(b".,!?;:")] = True
_LETTER = np.zeros(256, bool)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True


class LengthTable:
    """A hash table of fixed size from the hash of a unit to its number of tokens.

    Each hash has one slot. A later entry replaces the one in its slot, so the table never
    grows; what it has forgotten is counted again.
    """

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.keys, self.lengths = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        # Of several entries for one slot keep one, so that key and length stay together.
        slots, last = np.unique((hashes >> self.shift)[::-1], return_index=True)
        self.keys[slots], self.lengths[slots] = hashes[::-1][last], lengths[::-1][last]

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The number of tokens of each unit; -1 where the table doesn't know it."""
        slots = hashes >> self.shift
        return np.where(self.keys[slots] == hashes, self.lengths[slots], -1)


class UnitCounter:
    """Counts the tokens of single units, and remembers those counted before."""

    def __init__(self, tokenizer_path: str, bits: int = 20):
        # Tasks already use every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.lower().encode() for token in added]
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.seen = LengthTable(bits)

    def split(self, texts: pa.Array) -> Words:
        """Units: runs without white space, cut also between a letter and a punctuation mark."""
        words = split_words(texts, lower=self.ignores_case)
        raw = words.data.tobytes() if self.ignores_case else b""
        if any(s in raw for s in self.special):  # these strings are matched with their case
            words = split_words(texts, lower=False)
        cuts = np.flatnonzero(_MARK[words.data[1:]] & _LETTER[words.data[:-1]]) + 1
        # A text may start with a mark: a word starts there already.
        cuts = np.setdiff1d(cuts, words.offsets, assume_unique=False)
        starts = np.sort(np.concatenate([words.starts, cuts]))
        ends = np.sort(np.concatenate([words.ends, cuts]))
        return Words(words.data, starts, ends, np.searchsorted(starts, words.offsets), words.offsets)

    def encode(self, units: list[str]) -> np.ndarray:
        counts = [np.zeros(0, np.int64)]
        for at in range(0, len(units), UNITS_AT_ONCE):
            part = units[at : at + UNITS_AT_ONCE]
            got = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            counts.append(np.bincount(np.array(got.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(counts)

    def __call__(self, texts: pa.Array, frequent: LengthTable) -> np.ndarray:
        """The number of tokens of each text."""
        units = self.split(texts)
        hashes = word_hashes(units)
        lengths = frequent.get(hashes)
        rest = np.flatnonzero(lengths < 0)
        lengths[rest] = self.seen.get(hashes[rest])
        new = rest[lengths[rest] < 0]
        code, distinct = pd.factorize(hashes[new])
        first = np.zeros(len(distinct), np.int64)
        first[code[::-1]] = new[::-1]
        raw = units.data.tobytes()
        counts = self.encode([raw[a:b].decode() for a, b in zip(units.starts[first].tolist(), units.ends[first].tolist())])
        self.seen.put(distinct, counts)
        lengths[new] = counts[code]
        total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return np.diff(total[units.first])


@lru_cache(2)
def counter(tokenizer_path: str) -> UnitCounter:
    """This process's counter, which all its tasks share."""
    return UnitCounter(tokenizer_path)


def frequent_words(tokenizer_path: str, bits: int = 18) -> LengthTable:
    """The token counts of all words of ASCII letters that the vocabulary holds whole."""
    count = counter(tokenizer_path)
    suffix = json.loads(count.tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    words = sorted({w.removesuffix(suffix) for w in count.tokenizer.get_vocab() if w.endswith(suffix)})
    words = [w for w in words if w.isascii() and w.isalpha()]
    table = LengthTable(bits)
    if words:
        table.put(np.concatenate(hashes_of(words, lower=False)), count.encode(words))
    return table


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Counts equal those of the ``tokenizers`` library for the whole text without truncation,
    padding or tokens added around it; special strings inside a text count as it counts them.
    Null texts count as empty: no bytes, no tokens. Null and repeated ids keep their rows.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            n_tokens = counter(tokenizer_path)(piece["text"], frequent.value)
            n_bytes = pc.fill_null(pc.binary_length(piece["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([piece["doc_id"], n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
