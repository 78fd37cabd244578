"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tidewater.llm.common import stored
from tidewater.llm.decontamination import contamination, find_passages, remove_contaminated


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(texts, items, window):
    out = set()
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, item in items:
            want = words(item)
            size = min(window, len(want))
            for k in range(len(want) - size + 1 if want else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == want[k:k + size]:
                        hit |= set(range(at, at + size))
                        names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.add((i, len(own), len(hit), len(names), digest, bool(hit)))
    return out


def test_windows_equal_a_plain_search(spark, documents):
    pick = random.Random(9)
    made = lambda n: " ".join(pick.choice(["a", "B", "ç", "d-e", "f.", "x1"]) for _ in range(n))
    items = [(i, made(pick.randrange(1, 14))) for i in range(2, 30)] + [(100, None), (101, ""), (102, "!"), (103, "zz top")]
    texts = [None, "", "...", "zz", "Zz, TOP", *[made(pick.randrange(60)) for _ in range(40)], *[f"q {t} q" for _, t in items[:9]]]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = plain(texts, items, 4)
    assert {tuple(r) for r in contamination(documents(texts), table, 4).collect()} == want
    blocks = find_passages(documents(texts), table, 4, block_chars=100)
    assert {(r.doc_id, len(set(r["items"]))) for r in blocks.collect()} == {(w[0], w[3]) for w in want}
    kept = remove_contaminated(documents(texts), table, 4)
    assert kept.columns == ["doc_id", "text"] and {r.doc_id for r in kept.collect()} == {w[0] for w in want if not w[5]}


def test_slop_finds_words_out_of_place(spark, documents):
    item = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = documents(["one two three four", "one two and three four", "one x x x x two three four"])
    found = {r.doc_id for r in find_passages(docs, item, slop=1).collect() if r["items"]}
    assert found == {0, 1}


def test_documents_without_an_id_or_with_a_repeated_one(spark, documents):
    items = spark.createDataFrame([(1, "one two three four"), (2, "five six seven")], "item_id long, text string")
    docs = documents([(None, "one two three four x"), (None, "clean"), (3, "five six seven"), (3, "clean too")])
    assert contamination(docs, items).schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    want = [(0, 1, 0), (0, 5, 4), (3, 2, 0), (3, 3, 3)]
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in contamination(docs, items).collect()) == want
    assert sorted((r.doc_id or 0, r.n_words) for r in find_passages(docs, items, block_chars=10).collect()) == [w[:2] for w in want]
    assert sorted(r.text for r in remove_contaminated(docs, items).collect()) == ["clean", "clean too"]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(documents([]).limit(0), none).count() == 0
    assert [r.contaminated for r in contamination(documents(["a b"]), none).collect()] == [False]


def test_rows_of_megabytes_are_stored_a_few_to_a_row_group(spark):
    rows = stored(spark.range(0, 60, 1, 1).selectExpr("id", "randstr(1000000, 7) AS text"), "large-rows", large_rows=True)
    assert rows.count() == 60
    groups = [file.row_group(i).num_rows for name in rows.inputFiles() if (file := pq.ParquetFile(Path(name.removeprefix("file:"))).metadata)
              for i in range(file.num_row_groups)]
    assert sum(groups) == 60 and max(groups) <= 20
