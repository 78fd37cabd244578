"""Licence notices in documents, found through the rarest words of each notice.

Every notice has a mandatory key phrase, indexed by its rarest word over the whole corpus. In
each document that word gives the places where the key phrase would begin. Where it stands in
full, the words before and after it are aligned with the rest of the notice, so that a missing
or changed word counts only itself and an inserted one half; the notice counts if enough agree.
Phrases are short notices of which every word is mandatory; all their places are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import NOT_ALPHANUMERIC, hashes_of, pieces, split_words, word_hashes

# Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, customary wording of the notice, and the phrase in it that must stand in full.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction", "hereby granted free of charge"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted", "for any purpose with or without fee"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     "gnu lesser general public license"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
     "gnu affero general public license"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
            " this work", "waived all copyright"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     "creative commons attribution 4 0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd"),
]
# How many words more than the notice has may stand on either side of its key phrase.
INSERTED_WORDS = 8


class Template(NamedTuple):
    label: str
    words: np.ndarray
    key: slice  # the mandatory words
    is_phrase: bool


def templates() -> list[Template]:
    rows = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()] + [(*n, False) for n in NOTICES]
    texts, keys = hashes_of([r[1] for r in rows], NOT_ALPHANUMERIC), hashes_of([r[2] for r in rows], NOT_ALPHANUMERIC)
    out = []
    for (label, _, _, is_phrase), words, key in zip(rows, texts, keys):
        at = next(i for i in range(len(words)) if (words[i : i + len(key)] == key).all())
        out.append(Template(label, words, slice(at, at + len(key)), is_phrase))
    return out


def word_rarity(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each of the (sorted) words over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(words), np.int64), 0
        for piece in pieces(batches, "text"):
            at, place, doc, _ = _known_words(piece["text"], words)
            seen += np.bincount(np.unique(doc * len(words) + place) % len(words), minlength=len(words))
            total += piece.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(words))), pa.array(np.append(total, seen))], ["word", "docs"])

    counted = docs.select("text").mapInArrow(run, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).toPandas()
    docs_with = counted.set_index("word").docs.reindex(range(-1, len(words)), fill_value=0).to_numpy()
    return np.log((docs_with[0] + 1) / (docs_with[1:] + 1))


def _known_words(texts: pa.Array, known: np.ndarray):
    """Positions of known words, which word each is, its document, and all word hashes with the words."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    hashes = word_hashes(words)
    # Most words are unknown; a table of their lowest bits rules them out.
    maybe = np.zeros(1 << 16, bool)
    maybe[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    real = known[place] == hashes[at]
    at, place = at[real], place[real]
    return at, place, np.searchsorted(words.first, at, "right") - 1, (words, hashes)


def _aligned(wanted: np.ndarray, found: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """How many wanted words the best alignment with each row of ``found`` has in order, less half the inserted ones.

    Alignments begin at the first word of a row and may end at any.
    """
    inserted = np.arange(found.shape[1] + 1) / 2
    most = np.tile(-inserted, (len(found), 1))
    for word in wanted:
        most[:, 1:] = np.maximum(most[:, 1:], most[:, :-1] + (inside & (found == word)))
        most = np.maximum.accumulate(most + inserted, axis=1) - inserted
    return most.max(1)


def scan(docs: DataFrame, least_agreement: float = 0.7) -> DataFrame:
    """One row per document with its licences.

    ``n_words``; ``n_base`` places of phrases, ``first_word`` and ``last_word`` the smallest
    and largest word number (from 0) at which one starts, or null; ``base_labels`` of the
    phrases and ``labels`` of phrases and notices, each distinct, sorted and comma-joined;
    ``score``, the largest share of a notice's words that agree (1 for a
    phrase, 0 without any). Null and empty texts have no words and empty labels.
    """
    known = templates()
    vocabulary = np.unique(np.concatenate([t.words for t in known]))
    rarity = word_rarity(docs, vocabulary)
    # Postings of the rarest word of each key phrase: which notice, and where in its key phrase.
    postings: dict[int, list[tuple[int, int]]] = {}
    for number, t in enumerate(known):
        word = np.searchsorted(vocabulary, t.words[t.key])
        offset = int(np.argmax(rarity[word]))
        postings.setdefault(int(word[offset]), []).append((number, offset))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            at, word, _, (words, hashes) = _known_words(piece["text"], vocabulary)
            n = piece.num_rows
            base, score = np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            labels: list[list[set[str]]] = [[set(), set()] for _ in range(n)]
            for number, start in ((number, at[word == w] - offset) for w in postings for number, offset in postings[w]):
                t = known[number]
                key = t.words[t.key]
                start = start[(start >= 0) & (start + len(key) <= len(hashes))]
                doc = np.searchsorted(words.first, start, "right") - 1
                full = (start + len(key) <= words.first[doc + 1]) & (hashes[start[:, None] + np.arange(len(key))] == key).all(1)
                doc, start = doc[full], start[full]
                if not len(start):
                    continue
                agree = np.full(len(start), float(len(key)))
                # Both parts are read away from the key phrase.
                for part, first_place, step in ((t.words[: t.key.start][::-1], -1, -1), (t.words[t.key.stop :], len(key), 1)):
                    place = start[:, None] + first_place + step * np.arange(len(part) + INSERTED_WORDS if len(part) else 0)
                    inside = (place >= words.first[doc][:, None]) & (place < words.first[doc + 1][:, None])
                    agree += _aligned(part, hashes[place.clip(0, len(hashes) - 1)], inside)
                share = agree / len(t.words)
                good = share >= least_agreement
                doc, start, share = doc[good], start[good], share[good]
                np.maximum.at(score, doc, share)
                for d in np.unique(doc).tolist():
                    labels[d][1].add(t.label)
                    if t.is_phrase:
                        labels[d][0].add(t.label)
                if t.is_phrase:
                    base += np.bincount(doc, minlength=n)
                    np.minimum.at(first, doc, start - words.first[doc])
                    np.maximum.at(last, doc, start - words.first[doc])
            none = base == 0
            yield pa.RecordBatch.from_arrays([
                piece["doc_id"], pa.array(np.diff(words.first)), pa.array(base), pa.array(first, mask=none), pa.array(last, mask=none),
                pa.array([",".join(sorted(b)) for b, _ in labels]), pa.array([",".join(sorted(a)) for _, a in labels]), pa.array(score),
            ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
