"""Helpers shared by the text operators: stored intermediate tables and array tricks."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import shared_dir
from tidewater.sources.tables import table_path

# For rows of megabytes. Parquet looks at the size of its buffers after 100 rows at the earliest, and readers take
# a row group at once, so without these a task's memory grows with the number of rows it stores.
LARGE_ROWS = {f"parquet.{part}.size.row.check.{bound}": 1 for part in ("page", "block") for bound in ("min", "max")} | {
    "parquet.block.size": 16 << 20}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back.

    This cuts lineage: later steps read the files, which survive lost executors. With ``large_rows``
    they are written so that a task holds few rows at a time.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def row_key() -> Column:
    """A number for each document by its id and text, for joins: ids may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    while name in df.columns:
        name += "_"
    return name


def packed(rows: pa.RecordBatch) -> bytes:
    """A batch as compressed bytes, to store and move documents in few large rows."""
    sink = pa.BufferOutputStream()
    codec = pa.Codec("zstd", compression_level=6)
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked(blob: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(blob.as_buffer()).read_next_batch()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` of every pair."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(total)
