"""Streaming load: landed quote files are read as a stream; each arrival day is one
load run, validated, filtered against the marks and appended, with its audit row.

Days are loaded as if one after another in date order: the marks of a day include the
rows that earlier days appended, so a late quote for an already loaded date is dropped.
Quotes that land after their arrival day was loaded are a run of their own, which also
fills passed dates without a stored value.
That is computed for all waiting days at once
(:func:`tidewater.operators.ingest.sequential_loads`), so a load costs the same few Spark
jobs however many days it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest as ing
from tidewater.plans import derived
from tidewater.plans.loading import load_quotes
from tidewater.schemas import OBSERVATIONS, QUOTES
from tidewater.sources.tables import Warehouse
from tidewater.streaming.whole_days import day_tag, land, late_tag, work_by_days, worked_days

RUN_DAY = "arrival_day"


def load_days(warehouse: Warehouse, quotes: DataFrame, tag: str, prefix: str) -> None:
    """Load the quotes of whole arrival days, one run per day; a run's rows are stamped
    with its latest arrival time."""
    quotes = quotes.withColumn(RUN_DAY, F.to_date("ingested_at"))
    catalog = warehouse.read("series_catalog")
    keys = ("entity", RUN_DAY)
    runs = warehouse.append("stream_runs", quotes.groupBy(RUN_DAY).agg(F.max("ingested_at").alias("ingested_at")))
    daily = warehouse.append("daily_extract", ing.daily_quote_averages(quotes, catalog, keys))
    validation = warehouse.append("extract_validation", ing.validate_extract(daily, keys))
    if tag in warehouse.tags("observations"):
        done = warehouse.tagged("observations", tag)
        appended = warehouse.spark.read.parquet(*done) if done else None
    else:
        rows = ing.sequential_loads(daily, validation, derived.high_water_marks(warehouse), RUN_DAY, runs)
        appended = warehouse.append("observations", rows, tag=tag)
    if appended is None:
        appended = warehouse.spark.createDataFrame([], OBSERVATIONS).withColumn(RUN_DAY, F.lit(None).cast("date"))
    run_id = F.concat(F.lit(f"{prefix}-"), F.date_format(RUN_DAY, "yyyy-MM-dd"))
    audits = ing.run_audits(appended, validation, catalog, runs, RUN_DAY, run_id)
    warehouse.append("ingestion_runs", audits, tag=tag)


def late_rows(daily: DataFrame, validation: DataFrame, observations: DataFrame, run_at: str, marks: DataFrame) -> DataFrame:
    """Rows dated after the marks, and those of passed dates for which no value is stored."""
    after, before = (choose(daily, validation, observations, run_at, marks=marks) for choose in (ing.loadable_rows, ing.missed_rows))
    return after.unionByName(before)


def load_late(warehouse: Warehouse, quotes: DataFrame, tag: str) -> None:
    """Load quotes whose arrival days were loaded before they landed, as one run."""
    run_at = quotes.agg(F.max("ingested_at")).first()[0]
    load_quotes(warehouse, quotes, tag.removeprefix("run:"), str(run_at), late_rows)


def stream_ingest(warehouse: Warehouse, source_dir: str, checkpoint: str, prefix: str = "stream",
                  files_per_batch: int | None = None, close_last_day: bool = False) -> None:
    """Read the new quote files in ``source_dir`` (explicit schema) and load every complete day.

    The newest arrival day waits for a later one, unless ``close_last_day`` says that all its
    files have come. Progress lives in ``checkpoint`` and, by day, in the warehouse.
    """
    land(warehouse, source_dir, QUOTES, "landed_quotes", checkpoint, files_per_batch)
    work_by_days(warehouse, "landed_quotes", QUOTES, "ingested_at", prefix, "ingestion_runs", close_last_day,
                 lambda quotes, tag: load_days(warehouse, quotes, tag, prefix),
                 lambda quotes, tag: load_late(warehouse, quotes, tag))


def streamed_rows(warehouse: Warehouse, prefix: str = "stream") -> DataFrame:
    """All observation rows appended by the stream's loads."""
    days = sorted(worked_days(warehouse, "observations", prefix))
    paths = [path for day in days for path in warehouse.tagged("observations", day_tag(prefix, day))]
    paths += warehouse.segments("observations", late_tag(prefix))
    spark: SparkSession = warehouse.spark
    if not paths:
        return spark.createDataFrame([], OBSERVATIONS)
    return spark.read.schema(OBSERVATIONS).parquet(*paths).select(*OBSERVATIONS.fieldNames())
