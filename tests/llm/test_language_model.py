"""Word counts against a plain computation, and the Pitman-Yor model as a distribution."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import pitman_yor
from tidewater.llm.language_model import score_documents


def tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def test_scores_equal_a_plain_count_and_held_out_text_is_predicted(spark, documents):
    pick = random.Random(6)
    parts = ["the", "ing", "Er", "on", "é", "th"]
    word = lambda: "".join(pick.choice(parts) for _ in range(pick.randrange(1, 4)))
    texts = [None, "", " ", "Zq!", *[" ".join(word() for _ in range(pick.randrange(80))) for _ in range(120)]]
    train = Counter(t for i, text in enumerate(texts) if i % 7 != 2 for t in tokens(text))
    total = sum(train.values())
    rows = score_documents(documents(texts), F.col("doc_id") % 7 == 2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        want = sum(math.log10((train[t] + 1) / (total + len(train) + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 7 == 2, len(own), sum(train[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(want, rel=1e-12)
        assert r.score < 0 and r.perplexity == pytest.approx(10 ** (-r.score / len(own)))
    # Unseen text of the same kind is far likelier than its bytes are by themselves.
    held = [r for r in rows if r.held_out]
    size = sum(len((texts[r.doc_id] or "").encode()) + 1 for r in held)
    assert sum(r.score for r in held) > -0.35 * size * math.log10(256)


def test_words_out_of_order_are_less_likely(spark, documents):
    pick = random.Random(4)
    after = {i: [pick.randrange(60) for _ in range(3)] for i in range(60)}

    def fluent(n):
        words = [pick.randrange(60)]
        while len(words) < n:
            words.append(pick.choice(after[words[-1]]))
        return [f"w{i}" for i in words]

    held = [fluent(80) for _ in range(5)]
    texts = [*held, *[pick.sample(words, len(words)) for words in held], *[fluent(80) for _ in range(100)]]
    rows = {r.doc_id: r for r in score_documents(documents([" ".join(t) for t in texts]), F.col("doc_id") < 10).collect()}
    for i in range(5):
        assert rows[i].base_score == pytest.approx(rows[i + 5].base_score)
        assert rows[i].score > rows[i + 5].score + 10


def test_words_after_any_word_add_up_to_one():
    pick = np.random.default_rng(2)
    customers, room, word = pick.integers(0, 40, 200), np.repeat(np.arange(10), 20), np.tile(np.arange(20), 10)
    mean, last = pitman_yor.seat_followers(customers, room, word)
    assert (last <= customers).all() and ((last > 0) == (customers > 0)).all()
    served = customers - pitman_yor.FOLLOWER_DISCOUNT * mean
    spare = pitman_yor.STRENGTH + pitman_yor.FOLLOWER_DISCOUNT * np.bincount(room, mean)
    total = pitman_yor.STRENGTH + np.bincount(room, customers)
    chance = 10 ** pitman_yor.backed_off(served, spare[room], total[room], np.full(200, -np.log10(20)))
    assert np.bincount(room, chance) == pytest.approx(np.ones(10))


def test_no_documents_and_nothing_to_learn_from(spark, documents):
    assert score_documents(documents([]).limit(0), F.lit(False)).count() == 0
    row = score_documents(documents(["ab"]), F.lit(True)).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score == pytest.approx(-4 * math.log10(256))


def test_letters_after_any_context_add_up_to_one():
    words = [b"the ", b"then ", b"this ", b"is ", b"\n"]
    data, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
    grams = pitman_yor.letter_grams(data, lengths)
    levels = pitman_yor.fit(grams, np.full(len(grams), 50))
    for context in (b"", b"t", b"th", b"zzz", b"then"):
        tries = [context + bytes([b]) for b in range(256)]
        whole = pitman_yor.log_probabilities(levels, np.frombuffer(b"".join(tries), np.uint8), np.full(256, len(context) + 1))
        before = pitman_yor.log_probabilities(levels, np.frombuffer(context, np.uint8), np.array([len(context)]))[0] if context else 0
        assert (10 ** whole).sum() == pytest.approx(10 ** before)


def test_scores_do_not_depend_on_partitions_and_ids_may_be_missing(spark, documents):
    pick = random.Random(6)
    texts = [" ".join(f"w{int(pick.paretovariate(0.5)) % 900}" for _ in range(pick.randrange(60))) for _ in range(80)]
    docs = documents([(None if i % 9 == 0 else i, t) for i, t in enumerate(texts)] + [(5, texts[5])])
    one, many = (sorted((r.doc_id or -1, r.n_tokens, r.held_out, round(r.score, 6)) for r in score_documents(
        docs.repartition(n), F.col("doc_id") % 4 == 0).collect()) for n in (1, 7))
    assert one == many and len(one) == 81 and not any(held for i, _, held, _ in one if i == -1)
