"""Cleaning long time-series tables: revisions, staging, filling, warm-up and gaps.

Observations are long rows ``(keys..., series_name, date, value, ingested_at)``.
``keys`` names the entity columns (``("entity",)`` by default); every operator works
on all entities at once and entities never affect each other. Windows are always
partitioned by the keys and series, so the work of one partition is one entity's
calendar, which is bounded by the number of business days however many entities
the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTITY = ("entity",)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many tasks as the session shuffles to.

    Adaptive execution merges small partitions by their bytes. Model fits and long windows are
    small but slow, so they ask for a number of partitions, which it leaves alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_revision(observations: DataFrame, keys: Sequence[str] = ENTITY,
                    carry: Sequence[str] = ("series_id",)) -> DataFrame:
    """One row per entity, series and date: the newest load.

    The newest ``ingested_at`` wins; among rows loaded at the same time the largest
    value wins, with NULL below every number, so the result does not depend on row
    order. A newer NULL hides an older value. ``carry`` names the other columns
    kept from the winning row (they only break ties between identical loads).

    Plan shape: one aggregate of ``max(struct)``, a sort-based aggregate, after one
    hash partitioning by the entity keys. Every per-entity window or aggregate that
    follows (staging, the series pivot, fills, gaps, features) reuses that
    partitioning, so the whole chain sorts and shuffles the table once. An entity's
    rows are bounded by its calendar, so no partition key is hot.
    """
    group = [*keys, "series_name", "date"]
    newest = F.max(F.struct("ingested_at", "value", *carry)).alias("_newest")
    return (observations.groupBy(*group).agg(newest)
            .select(*keys, "date", "series_name",
                    *[F.col(f"_newest.{c}").alias(c) for c in carry],
                    F.col("_newest.value").alias("value"),
                    F.col("_newest.ingested_at").alias("ingested_at")))


def observed_days(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows that carry a value: the only meaning of a business day here."""
    return df.filter(F.col(value).isNotNull())


def stage_series(observations: DataFrame, keys: Sequence[str] = ENTITY,
                 series: Sequence[str] | None = None) -> DataFrame:
    """Staged series: the newest revision per day, days without a value removed.

    Revisions are resolved before the NULL filter, so a date whose newest load is
    NULL disappears. Returns ``(keys..., series_name, date, value)``.
    """
    if series is not None:
        observations = observations.filter(F.col("series_name").isin(list(series)))
    return (observed_days(latest_revision(observations, keys, carry=()))
            .select(*keys, "series_name", "date", "value"))


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                 suffix: str = "_filled") -> DataFrame:
    """Adds ``<col><suffix>``: the last non-NULL value at or before each row, by ``order``."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"{c}{suffix}") for c in cols])


def drop_warmup(df: DataFrame, keys: Sequence[str], n: int, order: str = "date") -> DataFrame:
    """Drops each entity's first ``n`` rows by ``order``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_row", F.row_number().over(w)).filter(F.col("_row") > n).drop("_row")


def complete_cases(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows in which every required column is non-NULL."""
    return df.dropna(how="any", subset=list(required))


def weekday_gaps(staged: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Monday-to-Friday dates without a staged value between each series' first and last.

    Gaps are generated only between consecutive staged dates (``lead``), so no
    calendar spine is built or joined: the output grows with the gaps themselves.
    """
    part = [*keys, "series_name"]
    w = Window.partitionBy(*part).orderBy("date")
    nxt = F.lead("date").over(w)
    gaps = (staged.select(*part, "date", nxt.alias("_next"))
            .filter(F.datediff("_next", "date") > 1)
            .select(*part, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date")))
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return gaps.filter(~F.dayofweek("date").isin(1, 7))


def trailing(keys: Sequence[str], n: int, order: str = "date") -> Window:
    """The last ``n`` rows up to and including the current one."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)


def lag_difference(c: str, keys: Sequence[str], n: int, order: str = "date") -> Column:
    """Value minus its value ``n`` rows earlier; NULL without such a row."""
    return F.col(c) - F.lag(c, n).over(Window.partitionBy(*keys).orderBy(order))


def rolling_stats(df: DataFrame, cols: Sequence[str], keys: Sequence[str], n: int, order: str = "date") -> DataFrame:
    """Adds ``<col>_mean`` and ``<col>_deviation`` (of the sample) over the last ``n`` rows, NULLs ignored.

    ``order`` is unique within the keys. Each calendar is cut into blocks of ``n`` rows, so that the last ``n``
    rows are the end of one block and the beginning of the next. Both are running aggregates, and the work
    doesn't grow with ``n``. Nothing is subtracted, so a far-off value has no effect once it has left the window.
    """
    row = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
    cut = df.withColumn("_row", row).withColumn("_block", F.floor(F.col("_row") / n))
    block = Window.partitionBy(*keys, "_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def moments(c: str, w: Window) -> Column:
        # An average of equal values may be off in its last digit, which would give them a deviation.
        mean = F.when(F.min(c).over(w) == F.max(c).over(w), F.min(c).over(w)).otherwise(F.avg(c).over(w))
        count = F.count(c).over(w)
        return F.struct(count.alias("n"), F.sum(c).over(w).alias("sum"), mean.alias("mean"),
                        (F.var_pop(c).over(w) * count).alias("squares"))

    ends = cut.select("*", *[moments(c, block.orderBy(F.desc("_row"))).alias(f"_end_{c}") for c in cols])
    parts = ends.select("*", *[moments(c, block.orderBy("_row")).alias(f"_begin_{c}") for c in cols])
    calendar = Window.partitionBy(*keys).orderBy(order)
    stats = []
    for c in cols:
        begin = F.col(f"_begin_{c}")
        end = F.when(F.col("_row") % n != n - 1, F.lag(f"_end_{c}", n - 1).over(calendar))
        parts = parts.withColumn(f"_end_{c}", end)
        end = F.col(f"_end_{c}")
        both = (end["n"] > 0) & (begin["n"] > 0)
        count = F.coalesce(end["n"], F.lit(0)) + begin["n"]
        total = F.when(both, end["sum"] + begin["sum"]).otherwise(F.coalesce(begin["sum"], end["sum"]))
        apart = begin["mean"] - end["mean"]
        squares = F.when(both, end["squares"] + begin["squares"] + apart * apart * end["n"] * begin["n"] / count).otherwise(
            F.coalesce(begin["squares"], end["squares"]))
        stats += [F.try_divide(total, count).alias(f"{c}_mean"),
                  F.when(count > 1, F.sqrt(F.try_divide(squares, count - 1))).alias(f"{c}_deviation")]
    return parts.select(*df.columns, *stats)


def zscore(c: str) -> Column:
    """(value - mean) / deviation of a column with :func:`rolling_stats`.

    NULL when the value is NULL or the deviation is 0 or undefined.
    """
    return F.try_divide(F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_deviation"))
