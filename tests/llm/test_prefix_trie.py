"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidewater.llm.prefix_trie import conversation_trie


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    starts: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            starts.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, members in starts.items():
        subtree = [p for p in starts if p[: len(path)] == path]
        childless = [p for p in subtree if not any(len(q) == len(p) + 1 and q[:-1] == p for q in starts)]
        saved = sum((len(starts[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        rows.append((min(members), len(path), min(starts[path[:-1]]) if path else None, len(members),
                     sum(len(p) == len(path) + 1 for p in subtree), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(tuple(r) for r in rows if r[2] is None) + sorted(tuple(r) for r in rows if r[2] is not None)


@pytest.mark.parametrize("seed, width", [(0, 8), (1, 3), (2, 1), (3, 2)])
def test_trie_equals_one_built_by_hand(spark, seed, width):
    # Made-up chats of few different turns, so that many start alike.
    pick = random.Random(seed)
    turns = [("user", "one two"), ("user", ""), ("", "user"), ("assistant", "é\tx  y"), ("assistant", "\x85 z")]
    chats = {c: [pick.choice(turns) for _ in range(pick.choice([1, 2, 3, 9, 14]))] for c in pick.sample(range(-20, 900), 60)}
    chats |= {c: [turns[0]] * 3 for c in range(2000, 2400)}
    rows = [(c, i or None, role or None, text or None) for c, chat in chats.items() for i, (role, text) in enumerate(chat)]
    rows.append((None, 1, "user", "of no conversation"))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as name", "2 as level").repartition(5)
    without = spark.createDataFrame([(5000,), (5001,), (next(iter(chats)),), (None,)], "conv_id long")
    chats |= {5000: [], 5001: []}
    assert ordered(conversation_trie(frame, without, width).collect()) == ordered(by_hand(chats))


def test_repeated_turns_empty_tables_and_a_long_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    twice = conversation_trie(spark.createDataFrame([(1, 1, "user", "a")] * 2, schema)).collect()
    assert ordered(twice) == ordered(by_hand({1: [("user", "a")] * 2}))
    assert conversation_trie(spark.createDataFrame([], schema)).collect() == []
    turns = [("user", f"turn {i}") for i in range(150)]
    rows = [(c, i, *t) for c in (1, 2) for i, t in enumerate(turns[: 100 * c])]
    assert ordered(conversation_trie(spark.createDataFrame(rows, schema), width=4).collect()) == ordered(by_hand({1: turns[:100], 2: turns}))
