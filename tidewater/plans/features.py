"""Model build jobs: staging, features, the stored feature mart and its data tests.

Each job takes the folder of input tables. The SQL constants state the same
results in plain SQL over those tables (one view per table name); the tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import FEATURE_COLS, MART_REQUIRED, SERIES
from tidewater.operators import features as feat
from tidewater.operators import quality as q
from tidewater.operators import timeseries as ts
from tidewater.plans import derived
from tidewater.plans.common import source, warehouse_for
from tidewater.sources.tables import Warehouse


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Newest load of each stored observation, so revisions replace earlier values."""
    return ts.latest_revision(source(spark, root, "observations"))


def stage_series(spark: SparkSession, root: str) -> DataFrame:
    """Staged daily series: newest revision per day, days without a value removed."""
    return ts.stage_series(source(spark, root, "observations"))


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each series' last known value carried forward over stored days without one."""
    revised = ts.latest_revision(source(spark, root, "observations"))
    filled = ts.forward_fill(revised, ["entity", "series_name"], "date", ["value"])
    return filled.select("entity", "series_name", "date", "value", "value_filled")


def spread_features(spark: SparkSession, root: str) -> DataFrame:
    """High-yield and investment-grade spreads aligned per entity with rolling features."""
    return feat.spread_features(source(spark, root, "observations"))


def cross_asset_features(spark: SparkSession, root: str) -> DataFrame:
    """Spread features plus volatility, yield curve, interbank spread and the composite."""
    return feat.cross_asset_features(source(spark, root, "observations"))


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays without a staged value between each series' first and last staged date."""
    return ts.weekday_gaps(ts.stage_series(source(spark, root, "observations")))


def fit_scaler_frame(mart: DataFrame) -> DataFrame:
    """Per-entity mean and population standard deviation (1.0 when 0) of the model features."""
    aggs = []
    for i, c in enumerate(FEATURE_COLS):
        sd = F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"m{i}"), F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"s{i}")]
    stats = mart.groupBy("entity").agg(F.count(F.lit(1)).alias("n_obs"), *aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("feature_index"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("scale"))
        for i, c in enumerate(FEATURE_COLS)])).alias("_f")
    return stats.select("entity", "n_obs", rows).select(
        "entity", "_f.feature", "_f.feature_index", "_f.mean", "_f.scale", "n_obs")


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Standardisation statistics of the six model features per entity over the mart."""
    return fit_scaler_frame(feat.feature_mart(source(spark, root, "observations")))


def feature_correlations_frame(mart: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of model features per entity over its mart rows.

    One aggregate of ``corr`` per pair; pairs near 1 or -1 flag features the model
    cannot tell apart (the stress composite is an exact mix of two others).
    """
    pairs = [(i, j) for i in range(len(FEATURE_COLS)) for j in range(i + 1, len(FEATURE_COLS))]
    stats = mart.groupBy("entity").agg(F.count(F.lit(1)).alias("n_obs"), *[
        F.corr(FEATURE_COLS[i], FEATURE_COLS[j]).alias(f"c{i}_{j}") for i, j in pairs])
    rows = F.explode(F.array(*[
        F.struct(F.lit(FEATURE_COLS[i]).alias("feature_a"), F.lit(FEATURE_COLS[j]).alias("feature_b"),
                 F.col(f"c{i}_{j}").alias("correlation")) for i, j in pairs])).alias("_p")
    return stats.select("entity", "n_obs", rows).select(
        "entity", "_p.feature_a", "_p.feature_b", "_p.correlation", "n_obs")


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each pair of model features per entity over the feature mart."""
    return feature_correlations_frame(feat.feature_mart(source(spark, root, "observations")))


def quality_checks(observations: DataFrame, features: DataFrame | None = None,
                   mart: DataFrame | None = None) -> list[q.Check]:
    """The data tests of the model build, from the raw table to the mart.

    ``features`` (cross-asset features, which have the spread features' rows and
    investment-grade values) and ``mart`` may be stored copies, so the tests read them
    instead of computing them again.
    """
    staged = ts.stage_series(observations)
    spreads = features if features is not None else feat.spread_features(observations)
    mart = mart if mart is not None else feat.feature_mart(observations)
    checks = [q.Check(f"source_not_null_{c}", "error", table=observations, failing=F.col(c).isNull())
              for c in ("date", "series_name", "series_id", "ingested_at")]
    dupes = (staged.groupBy("series_name", "entity", "date").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > 1))
    for s in SERIES:
        checks.append(q.Check(f"staged_unique_{s}", "error", table=dupes, failing=F.col("series_name") == s))
    for s in ("hy_oas", "ig_oas"):
        checks.append(q.Check(f"staged_non_negative_{s}", "error", table=staged,
                              failing=(F.col("series_name") == s) & (F.col("value") < 0)))
    checks.append(q.Check("ig_oas_present", "warn", table=spreads, failing=F.col("ig_oas").isNull()))
    any_null = F.lit(False)
    for c in ("date", *MART_REQUIRED):
        any_null = any_null | F.col(c).isNull()
    checks.append(q.Check("mart_not_null", "error", table=mart, failing=any_null))
    return checks


def feature_quality_report_frame(observations: DataFrame) -> DataFrame:
    return q.quality_report(quality_checks(observations))


def feature_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failing-row counts of every data test of the model build, with severity and gate."""
    return feature_quality_report_frame(source(spark, root, "observations"))


def run_data_tests(warehouse: Warehouse, observations: DataFrame | None = None) -> bool:
    """Runs the data tests on the stored features and mart and stores their report as table
    ``feature_quality_report``. Returns whether an error check blocks scoring."""
    observations = warehouse.read("observations") if observations is None else observations
    checks = quality_checks(observations, warehouse.read("cross_asset_features"), warehouse.read("feature_mart"))
    report = warehouse.replace("feature_quality_report", q.quality_report(checks))
    return bool(report.agg(F.max("blocking")).first()[0])


def build_mart(warehouse: Warehouse, observations: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """Rebuilds the stored feature mart from ``observations`` (the warehouse's) and runs the
    data tests. Returns the stored mart and whether an error check blocks scoring.

    The cross-asset features are computed once and stored with each row's calendar
    position; the mart is a filter of that table and the data tests read both.
    """
    stored = derived.rebuild_mart(warehouse, observations)
    return stored, run_data_tests(warehouse, observations)


def build_feature_mart(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Model build: overwrite the stored feature mart and run its data tests."""
    stored, _ = build_mart(warehouse_for(spark, root, warehouse))
    return stored


# ---------------------------------------------------------------------------
# The same results in SQL
# ---------------------------------------------------------------------------

LATEST_REVISION_SQL = """
SELECT entity, date, series_name, series_id, value, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY entity, series_name, date
    ORDER BY ingested_at DESC, value DESC NULLS LAST, series_id DESC) AS rn
  FROM observations)
WHERE rn = 1
"""

STAGE_SERIES_SQL = f"""
SELECT entity, series_name, date, value FROM ({LATEST_REVISION_SQL}) WHERE value IS NOT NULL
"""

FORWARD_FILL_SQL = f"""
SELECT entity, series_name, date, value,
  last_value(value IGNORE NULLS) OVER (
    PARTITION BY entity, series_name ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_filled
FROM ({LATEST_REVISION_SQL})
"""

CALENDAR_GAPS_SQL = f"""
WITH staged AS ({STAGE_SERIES_SQL}),
bounds AS (SELECT entity, series_name, min(date) AS lo, max(date) AS hi FROM staged GROUP BY entity, series_name),
spine AS (
  SELECT entity, series_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounds)
SELECT s.entity, s.series_name, s.date FROM spine s
WHERE dayofweek(s.date) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM staged t
                  WHERE t.entity = s.entity AND t.series_name = s.series_name AND t.date = s.date)
"""

# Reads the stored mart as table feature_mart.
FIT_SCALER_SQL = "\nUNION ALL\n".join(
    f"""SELECT entity, '{c}' AS feature, {i} AS feature_index, avg({c}) AS mean,
  CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale, count(*) AS n_obs
FROM feature_mart GROUP BY entity"""
    for i, c in enumerate(FEATURE_COLS))

# Reads the features as tables spread_features and feature_mart.
FEATURE_QUALITY_REPORT_SQL = f"""
WITH staged AS ({STAGE_SERIES_SQL}),
dupes AS (SELECT series_name FROM staged GROUP BY series_name, entity, date HAVING count(*) > 1),
r AS (
  SELECT 'source_not_null_date' AS check_name, 'error' AS severity, count(*) FILTER (WHERE date IS NULL) AS failures FROM observations
  UNION ALL SELECT 'source_not_null_series_name', 'error', count(*) FILTER (WHERE series_name IS NULL) FROM observations
  UNION ALL SELECT 'source_not_null_series_id', 'error', count(*) FILTER (WHERE series_id IS NULL) FROM observations
  UNION ALL SELECT 'source_not_null_ingested_at', 'error', count(*) FILTER (WHERE ingested_at IS NULL) FROM observations
  {"".join(f"UNION ALL SELECT 'staged_unique_{s}', 'error', count(*) FILTER (WHERE series_name = '{s}') FROM dupes " for s in SERIES)}
  UNION ALL SELECT 'staged_non_negative_hy_oas', 'error', count(*) FILTER (WHERE series_name = 'hy_oas' AND value < 0) FROM staged
  UNION ALL SELECT 'staged_non_negative_ig_oas', 'error', count(*) FILTER (WHERE series_name = 'ig_oas' AND value < 0) FROM staged
  UNION ALL SELECT 'ig_oas_present', 'warn', count(*) FILTER (WHERE ig_oas IS NULL) FROM spread_features
  UNION ALL SELECT 'mart_not_null', 'error', count(*) FILTER (WHERE date IS NULL OR hy_oas IS NULL OR ig_oas IS NULL
    OR vix IS NULL OR yield_curve IS NULL OR hy_oas_zscore_252d IS NULL OR ig_oas_zscore_252d IS NULL
    OR vix_zscore_252d IS NULL OR hy_oas_mom_21d IS NULL OR hy_oas_vol_21d IS NULL OR stress_composite IS NULL) FROM feature_mart)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status,
  bool_or(severity = 'error' AND failures > 0) OVER () AS blocking
FROM r
"""

FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT entity, '{a}' AS feature_a, '{b}' AS feature_b, corr({a}, {b}) AS correlation, count(*) AS n_obs
FROM feature_mart GROUP BY entity"""
    for i, a in enumerate(FEATURE_COLS) for b in FEATURE_COLS[i + 1:])
