"""Token ids of a corpus as files: one stream of ids in document order, packed by Simple-8b.

A folder of Parquet files holds the stream. Each row is a stretch of whole documents:

* ``shard``, ``first``: the file's place in the stream, and how many of its ids come before;
* ``doc_ids``, ``lengths``: the documents and how many ids each has, the end id included;
* ``words``: the ids, packed (see :mod:`tidewater.llm.simple8b`);
* ``blocks``: the word at which each block of ids starts, to read from the middle.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import simple8b
from tidewater.llm.common import ranges
from tidewater.llm.units import UnitEncoder
from tidewater.llm.words import pieces

# The library keeps much besides the ids, so it gets few units at a time.
UNITS_AT_ONCE = 20_000
SCHEMA = "shard int, first long, doc_ids array<long>, lengths array<long>, words binary, blocks array<long>"


@lru_cache(2)
def encoder(tokenizer_path: str) -> UnitEncoder:
    # Tasks already use every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(units), UNITS_AT_ONCE):
            part = [u.decode() for u in units[at : at + UNITS_AT_ONCE]]
            got = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(got.ids, np.int64))
            counts.append(np.bincount(np.array(got.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    return UnitEncoder(encode)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Encodes every whole text, adds ``end_id`` after each, and writes the files.

    Documents are ordered by ``doc_id`` over all files. Null and empty texts are the end id
    alone. An empty table writes files without rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for piece in pieces(batches, "text", 2 << 20):
            got = encoder(tokenizer_path)(piece["text"])
            lengths = np.diff(got.bounds) + 1
            stream = np.full(int(lengths.sum()), end_id, np.uint64)
            stream[ranges(np.cumsum(lengths) - lengths, lengths - 1)] = got.ids
            words, blocks = simple8b.encode(stream)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first": [first],
                "doc_ids": pa.array([piece["doc_id"]], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "words": [words.astype("<u8").tobytes()], "blocks": pa.array([blocks], pa.list_(pa.int64()))})
            first += len(stream)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids before it in the whole
    stream), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, doc_ids, lengths, words, blocks = (batch[c][row] for c in range(6))
                lengths = np.asarray(lengths.values)
                ends = np.cumsum(lengths)
                ids = simple8b.decode(np.frombuffer(words.as_buffer(), "<u8"), np.asarray(blocks.values), int(ends[-1]))
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for n, b in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(np.full(len(ends), shard.as_py(), np.int32)),
                    pa.array(first.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()),
                ], ["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    files = spark.read.schema(SCHEMA).parquet(folder)
    rows = files.mapInArrow(run, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    # One row per file, so the running total over all of them is small.
    sizes = files.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes = sizes.select("shard", before.alias("before"))
    return rows.join(sizes, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
