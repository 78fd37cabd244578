"""Fingerprints and groups against a plain computation of their definition."""

from __future__ import annotations

import random
import re

import xxhash

from tidewater.llm.simhash import keep_one_of_each_group, near_duplicate_groups


def plain(texts: dict[int, str | None]) -> dict[int, tuple[str, int]]:
    marks = {}
    for i, text in texts.items():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (f"{marks[i]:016x}", group[i]) for i in texts}


def test_groups_equal_the_definition(spark, documents):
    pick = random.Random(3)
    base = [" ".join(pick.choice("ab Cd é xyz q r\ts".split(" ")) for _ in range(300)) for _ in range(4)]
    texts = [None, "", " \n", "one", "One two", "ONE TWO three", *base, *base]
    for text in base:
        for _ in range(6):
            words = text.split(" ")
            words[pick.randrange(len(words))] = "changed"
            text = " ".join(words)
            texts.append(text)
    rows = dict(enumerate(texts))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == plain(rows)
    assert len({c for _, c in got.values()}) < len(texts) - 8


def test_empty_table_and_clashing_columns(spark, documents):
    from pyspark.sql import functions as F

    assert near_duplicate_groups(documents([]).limit(0)).count() == 0
    docs = documents(["a b c", "a b c", "x y z"], fingerprint=F.lit("own"), id=F.lit(1), node=F.lit(None).cast("int"))
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_one_row_of_each_group_stays(spark, documents):
    texts = ["a b c d e", "v w x y z", "k l m n o"]
    rows = [(4, texts[0]), (4, texts[0]), (9, texts[0]), (4, texts[1]), (7, texts[2])]
    kept = keep_one_of_each_group(documents(rows)).collect()
    assert sorted(map(tuple, kept)) == [(4, texts[0]), (4, texts[1]), (7, texts[2])]
