"""Repeated passages against a plain search, and names that ignore surroundings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.recompression import passage_names
from tidewater.llm.substring_dedup import remove_repeats, repeat_digests


def plain(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - length + 1):
            passage = tuple(words[k:k + length])
            if passage in seen:
                gone |= set(range(k, k + length))
            seen.add(passage)
        kept = [w for k, w in enumerate(words) if k not in gone]
        out[i] = (len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


def test_equal_passages_have_equal_names_anywhere():
    pick = np.random.default_rng(3)
    for letters in (1, 2, 3, 50):
        symbols = pick.integers(0, letters, 4000).astype(np.uint64)
        text = np.repeat(np.arange(4), 1000)
        starts = np.flatnonzero(np.arange(4000) % 1000 <= 980)
        names, known = passage_names(symbols, text, starts, 20), {}
        for start, name in zip(starts.tolist(), names.tolist()):
            assert known.setdefault(tuple(symbols[start:start + 20].tolist()), name) == name


def test_removed_words_equal_a_plain_search(spark, documents):
    pick = random.Random(8)
    made = lambda n, kinds=400: " ".join(f"w{pick.randrange(kinds)}" for _ in range(n))
    shared = [made(60), made(25), "und " * 70, "a b " * 40]
    texts = [None, "", " \n", made(19), made(20), "und " * 20, "Und " * 33]
    for _ in range(60):
        texts.append("\n".join(pick.choice([made(30), made(5, 2), *shared]) for _ in range(pick.randrange(6))))
    texts += texts[10:30]
    rows = [((i * 37) % 101, t) for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[1:] for r in repeat_digests(documents(rows)).collect()}
    assert got == plain(rows, 20)


def test_documents_keep_their_columns_and_white_space(spark, documents):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = documents([passage, f"new\n {passage}\t next one", passage, None, ""], starts=F.lit(1), cut=F.lit("x"))
    kept = remove_repeats(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: passage, 1: "new\n next one", 3: None, 4: ""}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_keep_their_text(spark, documents):
    made = lambda name, n=30: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, made("a")), (1, made("a")), (2, made("b")), (2, f"{made('c', 5)} {made('b')}"), (3, made("a")), (3, made("a"))]
    for parts in (1, 6):
        kept = remove_repeats(documents(rows).repartition(parts)).collect()
        texts = sorted(r.text.strip() for r in kept if r.doc_id == 1)
        assert texts == [made("a")] * 2
        # Of two texts under one id, one keeps the passage they share.
        assert sum("b0 " in r.text for r in kept if r.doc_id == 2) == 1
        assert not [r for r in kept if r.doc_id == 3]


def test_documents_without_an_id(spark, documents):
    made = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, made("a")), (None, made("b")), (7, made("b")), (None, "few words")]
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeat_digests(documents(rows)).collect()) == [(0, 2, 0), (0, 30, 0), (0, 30, 30), (7, 30, 0)]
    assert sorted((r.doc_id or 0, r.text) for r in remove_repeats(documents(rows)).collect()) == [(0, made("a")), (0, "few words"), (7, made("b"))]
