"""Incremental loading of daily observations from landed intraday quotes.

The load is set-based end to end: quotes are normalised and averaged per entity,
series and day; each entity's extract is validated; new rows are those after the
stored high-water mark of their entity and series. Marks and validation results
are small aggregates (one row per entity and series), so the joins against them
never multiply the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import SERIES
from tidewater.operators.timeseries import stage_series

ENTITY = ("entity",)


def normalized_series_name(c: str = "series_name") -> Column:
    """Series name as configured: surrounding spaces removed, lower case."""
    return F.lower(F.trim(F.col(c)))


def combine_series(frames: Sequence[DataFrame]) -> DataFrame:
    """One long table from per-series extracts with the same columns (UNION ALL by name)."""
    if not frames:
        raise ValueError("no series to combine")
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return combined


def clip_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of active configured series within each series' first and last date to keep.

    Adds ``series_id``. The catalog holds one row per configured series, so the join
    is planned as a broadcast by the optimizer's size estimate.
    """
    active = catalog.filter(F.col("is_active")).select("series_name", "series_id", "start_date", "end_date")
    joined = df.join(active, "series_name")
    in_range = (F.col("date") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("date") <= F.col("end_date")))
    return joined.filter(in_range).drop("start_date", "end_date")


def daily_quote_averages(quotes: DataFrame, catalog: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """One value per entity, series and calendar day of ``observed_at``.

    A quote counts once per ``quote_id``; NaN counts as NULL; unknown or inactive
    series and dates outside the catalog's range are left out. ``value`` is the mean
    of the non-NULL values (NULL if none) and ``n_quotes`` counts the kept quotes.

    Plan shape: the first aggregate removes redelivered copies keyed by quote id,
    which spreads even a very hot entity across all tasks; the second combines
    partially before its shuffle, so the data moved there is one row per entity,
    series and day per task.
    """
    normalized = quotes.select(
        *keys, "quote_id", normalized_series_name().alias("series_name"),
        F.to_date("observed_at").alias("date"),
        F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"))
    kept = clip_to_catalog(normalized, catalog)
    group = [*keys, "series_name", "date", "series_id"]
    once = kept.groupBy("quote_id", *group).agg(F.max("value").alias("value"))
    daily = once.groupBy(*group).agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_quotes"))
    return daily.select(*keys, "series_name", "date", "series_id", "value", "n_quotes")


def validate_extract(daily: DataFrame, keys: Sequence[str] = ENTITY, max_null_share: float = 0.40,
                     non_negative: Sequence[str] = ("hy_oas",)) -> DataFrame:
    """Per entity and series of an extract: days, share of NULL days, negative days of
    the series that must not go negative, and whether it passes."""
    negative = F.col("series_name").isin(list(non_negative)) & (F.col("value") < 0)
    checked = daily.groupBy(*keys, "series_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.count_if(F.col("value").isNull()).cast("double") / F.count(F.lit(1)).cast("double")).alias("null_share"),
        F.count_if(negative).alias("negative_days"))
    passed = (F.col("null_share") <= max_null_share) & (F.col("negative_days") == 0)
    return checked.withColumn("passed", passed)


def high_water_marks(observations: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Latest stored date per entity and series; NULL-valued and revised rows count."""
    return observations.groupBy(*keys, "series_name").agg(F.max("date").alias("mark_date"))


def new_rows(incoming: DataFrame, marks: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Rows dated after their entity and series' mark; every row of an unseen series."""
    joined = incoming.join(marks, [*keys, "series_name"], "left")
    return joined.filter(F.col("mark_date").isNull() | (F.col("date") > F.col("mark_date"))).drop("mark_date")


def loadable_rows(daily: DataFrame, validation: DataFrame, observations: DataFrame, run_at: str,
                  keys: Sequence[str] = ENTITY, marks: DataFrame | None = None) -> DataFrame:
    """The rows an incremental load appends: entities whose whole extract passed,
    dates after the stored marks, stamped with ``run_at``. With ``marks``, the marks of
    ``observations``, these aren't read."""
    failed = validation.filter(~F.col("passed")).select(*keys).distinct()
    eligible = daily.join(failed, list(keys), "left_anti")
    marks = high_water_marks(observations, keys) if marks is None else marks
    fresh = new_rows(eligible, marks, keys)
    return fresh.select(*keys, "date", "series_name", "series_id", "value",
                        F.to_timestamp_ntz(F.lit(run_at)).alias("ingested_at"))


def missed_rows(daily: DataFrame, validation: DataFrame, observations: DataFrame, run_at: str,
                keys: Sequence[str] = ENTITY, marks: DataFrame | None = None) -> DataFrame:
    """Late values that :func:`loadable_rows` leaves out for good: of entities whose whole
    extract passed, dated on or before the stored mark, where no value is stored (the day
    was never loaded, or its newest revision is NULL). Stored values are never replaced."""
    failed = validation.filter(~F.col("passed")).select(*keys).distinct()
    eligible = daily.filter(F.col("value").isNotNull()).join(failed, list(keys), "left_anti")
    marks = high_water_marks(observations, keys) if marks is None else marks
    late = (eligible.join(marks, [*keys, "series_name"])
            .filter(F.col("date") <= F.col("mark_date")))
    missed = late.join(stage_series(observations, keys), [*keys, "series_name", "date"], "left_anti")
    return missed.select(*keys, "date", "series_name", "series_id", "value",
                         F.to_timestamp_ntz(F.lit(run_at)).alias("ingested_at"))


def _one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def ingestion_audit(appended: DataFrame, validation: DataFrame, catalog: DataFrame,
                    run_id: str, run_at: str, keys: Sequence[str] = ENTITY) -> DataFrame:
    """The audit row of one load run.

    ``series_pulled`` is the number of configured active series, not the number
    observed. A run fails, with 0 rows, NULL dates and a message, when the extract
    held entities and every one of them failed validation.
    """
    stats = _one_row(appended.agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"),
                                  F.max("date").alias("hi")))
    entity = keys[0]
    outcome = _one_row(validation.agg(
        F.count_distinct(entity).alias("n_entities"),
        F.count_distinct(F.when(~F.col("passed"), F.col(entity))).alias("n_failed"),
        F.count_if(~F.col("passed")).alias("n_failed_series")))
    configured = _one_row(catalog.agg(F.count_if(F.col("is_active")).alias("n_series")))
    row = stats.join(outcome, "_one").join(configured, "_one")
    failed = (F.col("n_entities") > 0) & (F.col("n_failed") == F.col("n_entities"))
    message = F.format_string("validation failed for every entity (%d series failed)", F.col("n_failed_series"))
    return row.select(
        F.lit(run_id).alias("run_id"),
        F.to_timestamp_ntz(F.lit(run_at)).alias("run_at"),
        F.col("n_series").cast("int").alias("series_pulled"),
        F.when(failed, F.lit(0)).otherwise(F.col("n")).cast("int").alias("rows_inserted"),
        F.when(failed, F.lit(None)).otherwise(F.col("lo")).cast("date").alias("min_date"),
        F.when(failed, F.lit(None)).otherwise(F.col("hi")).cast("date").alias("max_date"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        F.when(failed, message).alias("error_message"))


def entity_audits(daily: DataFrame, validation: DataFrame, appended: DataFrame, run_id: str, run_at: str,
                  max_null_share: float = 0.40) -> DataFrame:
    """One audit row per entity of an extract, each entity counting as a run of its own.

    A failed run's message names its first failed series in alphabetical order.
    """
    share = F.format_string("%.1f", F.bround(F.col("null_share") * 100, 1))
    reason = F.when(F.col("null_share") > max_null_share, F.concat(
        "series_name", F.lit(" has "), share, F.lit("% null values — possible API or series issue"))).otherwise(
        F.concat("series_name", F.lit(" contains negative values — data integrity issue")))
    failed = (validation.filter(~F.col("passed")).groupBy("entity")
              .agg(F.min_by(reason, "series_name").alias("error_message")))
    loaded = appended.groupBy("entity").agg(F.count(F.lit(1)).alias("_n"), F.min("date").alias("min_date"),
                                            F.max("date").alias("max_date"))
    runs = daily.select("entity").distinct().join(failed, "entity", "left").join(loaded, "entity", "left")
    return runs.select(
        F.concat(F.lit(f"{run_id}/"), "entity").alias("run_id"), "entity",
        F.to_timestamp_ntz(F.lit(run_at)).alias("run_at"), F.lit(len(SERIES)).alias("series_pulled"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("rows_inserted"), "min_date", "max_date",
        F.when(F.col("error_message").isNull(), "success").otherwise("failed").alias("status"), "error_message")


def series_coverage(observations: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """First date, last date and stored rows per entity and series."""
    return observations.groupBy(*keys, "series_name").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"))


def replacement_rows(daily: DataFrame, series: str, run_at: str, keys: Sequence[str] = ENTITY) -> DataFrame:
    """A full fresh history of ``series``: every daily row with a value, no mark."""
    return (daily.filter((F.col("series_name") == series) & F.col("value").isNotNull())
            .select(*keys, "date", "series_name", "series_id", "value",
                    F.to_timestamp_ntz(F.lit(run_at)).alias("ingested_at")))


def sequential_loads(daily: DataFrame, validation: DataFrame, marks: DataFrame, run_col: str,
                     run_at: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """The rows that loading several runs one after another, in ``run_col`` order,
    would append, computed for all runs at once.

    ``daily`` and ``validation`` carry ``run_col``; ``run_at`` maps each run to its load
    time. An entity failing validation in a run loads nothing in that run. A row is
    appended when it is dated after its stored mark (in ``marks``) and after every date its entity
    and series appended in earlier runs. Because a row at or before that mark would
    not have raised it, the earlier runs' contribution is simply the latest date of
    their passing rows, a running maximum over runs: one window per entity and series
    whose length is the number of runs.
    """
    ks = [*keys, "series_name"]
    failed = validation.filter(~F.col("passed")).select(*keys, run_col).distinct()
    passing = daily.join(failed, [*keys, run_col], "left_anti")
    tops = passing.groupBy(*ks, run_col).agg(F.max("date").alias("_top"))
    w = Window.partitionBy(*ks).orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = tops.select(*ks, run_col, F.max("_top").over(w).alias("_earlier"))
    marked = (passing.join(earlier, [*ks, run_col], "left")
              .join(marks, ks, "left"))
    mark = F.greatest(F.col("mark_date"), F.col("_earlier"))
    fresh = marked.filter(mark.isNull() | (F.col("date") > mark)).join(run_at, run_col)
    return fresh.select(run_col, *keys, "date", "series_name", "series_id", "value", "ingested_at")


def run_audits(appended: DataFrame, validation: DataFrame, catalog: DataFrame, run_at: DataFrame,
               run_col: str, run_id: F.Column, keys: Sequence[str] = ENTITY) -> DataFrame:
    """One audit row per run, as :func:`ingestion_audit` gives for a single run."""
    entity = keys[0]
    stats = appended.groupBy(run_col).agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"),
                                          F.max("date").alias("hi"))
    outcome = validation.groupBy(run_col).agg(
        F.count_distinct(entity).alias("n_entities"),
        F.count_distinct(F.when(~F.col("passed"), F.col(entity))).alias("n_failed"),
        F.count_if(~F.col("passed")).alias("n_failed_series"))
    configured = _one_row(catalog.agg(F.count_if(F.col("is_active")).alias("n_series")))
    row = (run_at.join(stats, run_col, "left").join(outcome, run_col, "left")
           .withColumn("_one", F.lit(1)).join(configured, "_one"))
    failed = (F.coalesce(F.col("n_entities"), F.lit(0)) > 0) & (F.col("n_failed") == F.col("n_entities"))
    message = F.format_string("validation failed for every entity (%d series failed)", F.col("n_failed_series"))
    return row.select(
        run_id.alias("run_id"), F.col("ingested_at").alias("run_at"),
        F.col("n_series").cast("int").alias("series_pulled"),
        F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("rows_inserted"),
        F.when(failed, F.lit(None)).otherwise(F.col("lo")).cast("date").alias("min_date"),
        F.when(failed, F.lit(None)).otherwise(F.col("hi")).cast("date").alias("max_date"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("success")).alias("status"),
        F.when(failed, message).alias("error_message"))
