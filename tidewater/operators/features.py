"""Feature engineering: spreads aligned to the high-yield calendar, rolling statistics
and the feature mart that training and scoring read.

Plan shape: two shuffles. The revision aggregate combines copies and revisions in
every task before shuffling by (entity, series, date), so no entity can overload a
task however many rows it holds. Its output, bounded by each entity's calendar, is
then partitioned by entity once; the pivot of the five series into columns and every
window below reuse that partitioning. The pivot replaces the per-series left joins: an
entity's calendar is its staged high-yield dates and every other series is looked up
on the exact date, which is what a group-by on (entity, date) gives directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import MART_REQUIRED, SERIES, WARMUP_ROWS
from tidewater.operators.timeseries import (
    ENTITY, complete_cases, lag_difference, rolling_stats, spread, stage_series, trailing, zscore,
)

SPREAD_COLUMNS = (
    "hy_oas", "ig_oas", "hy_ig_spread_ratio", "hy_oas_mom_21d", "hy_oas_mom_63d",
    "hy_oas_zscore_252d", "ig_oas_zscore_252d", "hy_oas_vol_21d", "hy_oas_vol_63d",
    "hy_oas_avg_63d", "hy_oas_avg_252d",
)

CROSS_ASSET_COLUMNS = SPREAD_COLUMNS + (
    "vix", "yield_curve", "ted_spread", "vix_zscore_252d", "vix_mom_21d",
    "yield_curve_mom_21d", "stress_composite",
)

MART_COLUMNS = (
    "hy_oas", "ig_oas", "vix", "yield_curve", "hy_ig_spread_ratio", "hy_oas_zscore_252d",
    "ig_oas_zscore_252d", "vix_zscore_252d", "hy_oas_mom_21d", "hy_oas_mom_63d",
    "vix_mom_21d", "yield_curve_mom_21d", "hy_oas_vol_21d", "hy_oas_vol_63d", "stress_composite",
)


def aligned_series(observations: DataFrame, keys: Sequence[str] = ENTITY,
                   series: Sequence[str] = SERIES) -> DataFrame:
    """One row per entity and staged high-yield date, one column per series.

    A series without a staged value on that exact date is NULL. The staged rows
    (de-duplicated, so bounded by each entity's calendar) are partitioned by the keys
    once; the pivot and every later window reuse that partitioning.
    """
    staged = spread(stage_series(observations, keys, series), *keys)
    wide = staged.groupBy(*keys, "date").agg(
        *[F.max(F.when(F.col("series_name") == s, F.col("value"))).alias(s) for s in series])
    return wide.filter(F.col("hy_oas").isNotNull())


def spread_ratio(num: str, den: str) -> F.Column:
    """num / den when den is above 0, otherwise NULL."""
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _spread_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    yearly = rolling_stats(df, [c for c in ("hy_oas", "ig_oas", "vix") if c in df.columns], keys, 252)
    changed = yearly.withColumn("_hy_change", lag_difference("hy_oas", keys, 1))
    return changed.select(
        *keys, "date", *[c for c in yearly.columns if c not in (*keys, "date")],
        spread_ratio("hy_oas", "ig_oas").alias("hy_ig_spread_ratio"),
        lag_difference("hy_oas", keys, 21).alias("hy_oas_mom_21d"),
        lag_difference("hy_oas", keys, 63).alias("hy_oas_mom_63d"),
        zscore("hy_oas").alias("hy_oas_zscore_252d"),
        zscore("ig_oas").alias("ig_oas_zscore_252d"),
        F.stddev_samp("_hy_change").over(trailing(keys, 21)).alias("hy_oas_vol_21d"),
        F.stddev_samp("_hy_change").over(trailing(keys, 63)).alias("hy_oas_vol_63d"),
        F.avg("hy_oas").over(trailing(keys, 63)).alias("hy_oas_avg_63d"),
        F.col("hy_oas_mean").alias("hy_oas_avg_252d"),
    )


def spread_features(observations: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Investment-grade aligned to high-yield dates with ratio, momentum, volatility,
    rolling means and z-scores. Frames count calendar rows and have no minimum length."""
    aligned = aligned_series(observations, keys, ("hy_oas", "ig_oas"))
    return _spread_columns(aligned, keys).select(*keys, "date", *SPREAD_COLUMNS)


def cross_asset_features(observations: DataFrame, keys: Sequence[str] = ENTITY,
                         calendar_row: bool = False) -> DataFrame:
    """Spread features plus volatility index, yield curve and interbank spread on the
    exact date, the volatility z-score, two momenta and the stress composite.

    With ``calendar_row`` the row's 1-based position in its entity's calendar is kept
    as ``calendar_row``, so the mart can be cut from a stored copy without sorting again.
    """
    aligned = aligned_series(observations, keys, SERIES)
    spreads = _spread_columns(aligned, keys)
    w = Window.partitionBy(*keys).orderBy("date")
    crossed = spreads.select(
        "*",
        zscore("vix").alias("vix_zscore_252d"),
        lag_difference("vix", keys, 21).alias("vix_mom_21d"),
        lag_difference("yield_curve", keys, 21).alias("yield_curve_mom_21d"),
        F.row_number().over(w).alias("calendar_row"),
    ).withColumn("stress_composite", (F.col("hy_oas_zscore_252d") + F.col("vix_zscore_252d")) / 2.0)
    extra = ["calendar_row"] if calendar_row else []
    return crossed.select(*keys, "date", *CROSS_ASSET_COLUMNS, *extra)


def mart_from_features(features: DataFrame, keys: Sequence[str] = ENTITY, warmup: int = WARMUP_ROWS) -> DataFrame:
    """The mart cut from cross-asset features that carry ``calendar_row``: rows after the
    warm-up that are complete. A filter only, so a stored feature table needs no shuffle."""
    after = features.filter(F.col("calendar_row") > warmup)
    return complete_cases(after, MART_REQUIRED).select(*keys, "date", *MART_COLUMNS)


def feature_mart(observations: DataFrame, keys: Sequence[str] = ENTITY,
                 warmup: int = WARMUP_ROWS) -> DataFrame:
    """The model input: cross-asset features after each entity's first ``warmup``
    calendar rows, keeping only complete rows. The warm-up is counted before the
    completeness filter, and later rows stay even when earlier ones were dropped."""
    return mart_from_features(cross_asset_features(observations, keys, calendar_row=True), keys, warmup)
