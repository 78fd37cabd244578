"""Token counts against the public library on whole texts."""

from __future__ import annotations

import os
import random

import pytest

from tidewater.llm.token_counts import LengthTable, count_tokens
from tidewater.llm.words import hashes_of


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    pick = random.Random(11)
    parts = [*"aAbZ  \n\t.,!?;:'’1é 　İß中😀́\x85\x1c|<>", "'s", "'LL ", "the ", " And", "ing", "<|endoftext|>",
             "<|ENDOFTEXT|>", "<|startoftext|>", "endoftext|>", "é", "...", "ΑΣ "]
    odd = ["".join(pick.choice(parts) for _ in range(pick.randrange(120))) for _ in range(400)]
    return [None, "", " ", ".", "!a", "a.", "the", "same text", "same text", "word " * 3000, "x" * 100_000, *odd]


def test_counts_equal_the_library(spark, documents, path):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(path), made_up_texts()
    got = {r.doc_id: r for r in count_tokens(documents(texts), path, limit=50).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 50), text


def test_null_and_repeated_ids_empty_table_and_other_columns(spark, documents, path):
    docs = documents([(None, "one two"), (None, None), (1, "one"), (1, "one")])
    docs = docs.selectExpr("*", "'x' as n_tokens", "1 as n_bytes")
    rows = sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs, path).collect())
    assert rows == [(0, 0), (0, 2), (1, 1), (1, 1)]
    assert count_tokens(docs.limit(0), path).collect() == []


def test_a_full_table_forgets_but_never_errs():
    table, words = LengthTable(4), [f"w{i}" for i in range(200)]
    hashes = [h[0] for h in hashes_of(words)]
    import numpy as np

    hashes, lengths = np.array(hashes, np.uint64), np.arange(200)
    table.put(hashes, lengths)
    found = table.get(hashes)
    assert 0 < (found >= 0).sum() <= 16 and ((found == lengths) | (found < 0)).all()


def test_words_that_a_sum_of_powers_confuses_differ():
    # Made up: a word and its mirror image whose letters cancel out in powers of any odd base.
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    one, other = hashes_of([word, word.translate(str.maketrans("ab", "ba"))])
    assert one[0] != other[0]
