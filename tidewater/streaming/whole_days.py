"""Files are landed as they come and worked on by whole days.

How a day's rows fall into files, and files into micro-batches, must not change a result. So
the stream only lands its rows in a warehouse table (:func:`land`), and :func:`work_by_days`
then takes the days that are complete: those before the newest landed day or, when the caller
closes it, the newest day too. Rows that land after their day was worked on are a late
delivery, a piece of work of its own.

Before a piece of work begins, a table notes which days of which files it takes. So a piece
that stopped half way goes on with the same rows, and a replayed micro-batch or a new
checkpoint lands rows again without their being worked on twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import Warehouse


FILE, DAY = "source_file", "landed_day"
TAKEN = T.StructType([T.StructField(FILE, T.StringType()), T.StructField(DAY, T.DateType())])


def land(warehouse: Warehouse, source_dir: str, schema: T.StructType, table: str, checkpoint: str,
         files_per_batch: int | None = None) -> None:
    """Streams the files of ``source_dir`` not seen by ``checkpoint`` into ``table``, then stops."""
    reader = warehouse.spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source_dir).select("*", F.col("_metadata.file_path").alias(FILE)).writeStream
             .foreachBatch(lambda rows, batch_id: warehouse.append(table, rows))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def day_tag(prefix: str, day: date) -> str:
    return f"days:{prefix}:{day.isoformat()}"


def late_tag(prefix: str, number: int | str = "") -> str:
    return f"run:{prefix}-late-{number}"


def worked_days(warehouse: Warehouse, table: str, prefix: str) -> set[date]:
    """The last day of each piece of work whose rows are in ``table``."""
    found = (re.fullmatch(rf"days:{re.escape(prefix)}:(\d+-\d\d-\d\d)", tag) for tag in warehouse.tags(table))
    return {date.fromisoformat(m[1]) for m in found if m}


def work_by_days(warehouse: Warehouse, landed: str, schema: T.StructType, time_col: str, prefix: str,
                 finished: str, close_last_day: bool, work: Callable[[DataFrame, str], None],
                 work_late: Callable[[DataFrame, str], None]) -> None:
    """Calls ``work(rows, tag)`` with the rows of all complete days not worked on yet.

    Before that, ``work_late`` gets the rows that landed since their day was worked on. Both
    write to the table ``finished`` last of all, with the tag.
    """
    rows = warehouse.read(landed, T.StructType([*schema.fields, T.StructField(FILE, T.StringType())]))
    rows = rows.withColumn(FILE, F.coalesce(FILE, F.lit(""))).withColumn(DAY, F.to_date(time_col))
    newest = rows.agg(F.max(DAY)).first()[0]
    if newest is None:
        return
    taken = f"{landed}_taken"

    def do(tag: str) -> None:
        piece = warehouse.spark.read.schema(TAKEN).parquet(*warehouse.tagged(taken, tag))
        call = work_late if tag.startswith(late_tag(prefix)) else work
        call(rows.join(piece, TAKEN.names, "left_semi").select(*schema.names), tag)

    def take(some: Column, tag: str) -> None:
        free = rows.filter(some).select(*TAKEN.names).distinct().join(warehouse.read(taken, TAKEN), TAKEN.names, "left_anti")
        if not free.isEmpty():
            warehouse.append(taken, free, tag=tag)
            do(tag)

    for tag in sorted(warehouse.tags(taken) - warehouse.tags(finished)):
        do(tag)
    before = max(worked_days(warehouse, finished, prefix), default=date(1900, 1, 1))
    number = sum(tag.startswith(late_tag(prefix)) for tag in warehouse.tags(taken)) + 1
    take(F.col(DAY) <= F.lit(before), late_tag(prefix, number))
    last = newest if close_last_day else newest - timedelta(days=1)
    if last > before:
        take((F.col(DAY) > F.lit(before)) & (F.col(DAY) <= F.lit(last)), day_tag(prefix, last))
    warehouse.replace(landed, rows.filter(F.col(DAY) > F.lit(max(before, last))).drop(DAY))
