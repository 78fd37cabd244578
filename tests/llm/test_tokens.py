"""Token encodings against the public libraries, and exact round trips of the packed files."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from tidewater.llm import simple8b
from tidewater.llm.bpe import decode_documents, encode_documents, token_digests, vocabulary
from tidewater.llm.token_files import read_token_files, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(5)
    parts = [*"aab bc  \n\n\t.,'1é 　Ññ中😀 \r\x0b\x85\x1c", "'s", "'ll ", "the ", " and", "ing", "<|endoftext|>"]
    odd = ["".join(pick.choice(parts) for _ in range(pick.randrange(120))) for _ in range(300)]
    return [None, "", " ", "\n", "a" * 5001, "ab" * 3000, " " * 999 + "x", "aaaa aaa", "same text", "same text", *odd]


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, documents, texts):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    encoded = encode_documents(documents(texts), path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: bytes(r.text).decode() for r in decode_documents(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    for r in token_digests(documents(texts), path).collect():
        ids = np.array(want[r.doc_id], "<u4").tobytes()
        assert (r.n_tokens, r.ids_sha256) == (len(want[r.doc_id]), hashlib.sha256(ids).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_long_words_and_many_odd_ones_equal_tiktoken():
    import base64
    import time

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(9)
    words = ["".join(pick.choices(letters, k=pick.randrange(2, 90))) for letters in
             ("th", "the", "ing", "aeiou", "estr", "abcdefghijklmnopqrstuvwxyz", "-=", "=-_*", "0123456789", "éèç") for _ in range(700)]
    words += ["th" * 2000, "a" * 999 + "th" * 500, "ation" * 800, "".join(pick.choices("etaoins", k=20_000))]
    ids, counts = vocabulary(path).merge([w.encode() for w in words])
    for word, got in zip(words, np.split(ids, np.cumsum(counts)[:-1])):
        # The library looks up whole words first, which merging alone need not give.
        assert got.tolist() == library.encode_ordinary(word) or word.encode() in ranks, word
    begun = time.monotonic()
    ids, _ = vocabulary(path).merge([b"th" * 500_000])
    assert b"".join(vocabulary(path).tokens[i] for i in ids.tolist()) == b"th" * 500_000
    assert time.monotonic() - begun < 60


def test_token_files_hold_the_library_ids_in_order(spark, documents, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    write_token_files(documents(texts), path, f"{scratch}/tokens")
    start = 0
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect())
    assert len(rows) == len(texts)
    for i, r in enumerate(rows):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(documents([]).limit(0), path, f"{scratch}/tokens")
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_simple8b_round_trip(seed):
    pick = np.random.default_rng(seed)
    n = int(pick.integers(0, 5000))
    values = pick.integers(0, 1 << 62, n, np.uint64) * np.uint64(4) >> pick.integers(0, 65 if seed % 2 else 20, n).clip(0, 63).astype(np.uint64)
    values[pick.random(n) < 0.3] = 0
    words, blocks = simple8b.encode(values)
    assert (simple8b.decode(words, blocks, n) == values).all()


def test_simple8b_packs_small_numbers():
    assert len(simple8b.encode(np.ones(1020, np.uint64))[0]) == 17
