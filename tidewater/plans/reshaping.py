"""Reshaping and per-row enrichment jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import SERIES
from tidewater.functions import columns as fx
from tidewater.operators import reshape as rs
from tidewater.operators import timeseries as ts
from tidewater.plans.common import source
from tidewater.sources.tables import list_names, read_table


def deduplicate_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Landed quotes without redelivered copies: the latest arrival per quote id."""
    quotes = source(spark, root, "quotes")
    return rs.deduplicate(quotes, ["quote_id"], [F.col("ingested_at").desc()])


def union_relations(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations and landed quotes stacked by column name, tagged by source."""
    return rs.union_relations([("observations", source(spark, root, "observations")),
                               ("quotes", source(spark, root, "quotes"))])


def table_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables stored as ``<name>.parquet`` under ``root``."""
    return [n[: -len(".parquet")] for n in list_names(spark, root) if n.endswith(".parquet")]


def union_by_pattern(spark: SparkSession, root: str, pattern: str = "%tions",
                     exclude: str | None = "co%") -> DataFrame:
    """Every stored table whose name matches a LIKE pattern (case-insensitive), minus
    ``exclude`` (likewise), unioned by column name and tagged with its table name. The default
    patterns pick observations and predictions, but neither conversations nor corrections."""
    names = rs.matching_names(table_names(spark, root), pattern, exclude)
    if not names:
        raise ValueError(f"no table under {root} matches {pattern!r}")
    return rs.union_relations([(n, read_table(spark, root, n)) for n in names])


def pivot_series_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per entity and date, one count column per series (0 when absent)."""
    counts = rs.pivot(source(spark, root, "observations"), ["entity", "date"], "series_name", SERIES)
    return counts.select("entity", "date", *[F.col(s).cast("bigint").alias(s) for s in SERIES])


def unpivot_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The three probability columns of stored predictions as long rows."""
    preds = source(spark, root, "predictions")
    return rs.unpivot(preds, "double", exclude=["entity", "date", "scored_at"],
                      remove=["regime_label", "regime_state", "hy_oas", "stress_composite"])


def column_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent raw series names in landed quotes."""
    return rs.column_values(source(spark, root, "quotes"), "series_name", max_records=10)


def star_select(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations without the load time, columns prefixed ``obs_``."""
    return rs.star(source(spark, root, "observations"), exclude=["INGESTED_AT"], prefix="obs_")


def nullcheck_table(spark: SparkSession, root: str) -> DataFrame:
    """The entity table with empty strings turned into NULL."""
    return rs.nullcheck_table(source(spark, root, "entities"))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """A stable MD5 row key of each stored observation."""
    obs = source(spark, root, "observations")
    key = fx.surrogate_key([("entity", "string"), ("series_name", "string"), ("date", "date"), ("value", "double")])
    return obs.select("entity", "series_name", "date", "value", key.alias("row_key"))


def safe_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Sum and margin of prediction probabilities with missing values read as zero."""
    preds = source(spark, root, "predictions")
    return preds.select(
        "entity", "date", "scored_at",
        fx.safe_add("prob_compression", "prob_elevated", "prob_stress").alias("prob_sum"),
        fx.safe_subtract("prob_stress", "prob_compression", "prob_elevated").alias("prob_margin"))


def safe_divide(spark: SparkSession, root: str) -> DataFrame:
    """Odds of stress against compression per prediction, NULL on a zero divisor."""
    preds = source(spark, root, "predictions")
    return preds.select("entity", "date", "scored_at",
                        fx.safe_divide("prob_stress", "prob_compression").alias("stress_odds"))


def width_bucket_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of each entity's staged high-yield spread in 20 buckets over [0, 20)."""
    staged = ts.stage_series(source(spark, root, "observations"), series=["hy_oas"])
    bucket = fx.equal_width_bucket("value", 0.0, 20.0, 20).alias("bucket")
    return staged.groupBy("entity", bucket).agg(F.count(F.lit(1)).alias("n_days"))


def haversine_distance(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres between each entity's headquarters and main operations site."""
    ent = source(spark, root, "entities")
    km = fx.haversine_distance("hq_lat", "hq_lon", "ops_lat", "ops_lon", unit="km")
    return ent.select("entity", km.alias("distance_km"))


def url_host(spark: SparkSession, root: str) -> DataFrame:
    """Host of each entity's investor-relations link."""
    return source(spark, root, "entities").select("entity", fx.url_host("ir_url").alias("host"))


def url_path(spark: SparkSession, root: str) -> DataFrame:
    """Path of each entity's investor-relations link."""
    return source(spark, root, "entities").select("entity", fx.url_path("ir_url").alias("path"))


def url_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Value of the ``id`` parameter of each entity's investor-relations link."""
    return source(spark, root, "entities").select("entity", fx.url_parameter("ir_url", "id").alias("id_value"))


# ---------------------------------------------------------------------------
# The same results in SQL
# ---------------------------------------------------------------------------

DEDUPLICATE_QUOTES_SQL = """
SELECT quote_id, entity, series_name, observed_at, value, source, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY ingested_at DESC) AS rn FROM quotes)
WHERE rn = 1
"""

UNION_RELATIONS_SQL = """
SELECT entity, date, series_name, series_id, value, ingested_at,
  CAST(NULL AS BIGINT) AS quote_id, CAST(NULL AS TIMESTAMP) AS observed_at, CAST(NULL AS VARCHAR) AS source,
  'observations' AS source_relation
FROM observations
UNION ALL
SELECT entity, CAST(NULL AS DATE), series_name, CAST(NULL AS VARCHAR), value, ingested_at,
  quote_id, observed_at, source, 'quotes'
FROM quotes
"""

UNION_BY_PATTERN_SQL = """
SELECT entity, date, series_name, series_id, value, ingested_at,
  CAST(NULL AS VARCHAR) AS regime_label, CAST(NULL AS INTEGER) AS regime_state,
  CAST(NULL AS DOUBLE) AS prob_compression, CAST(NULL AS DOUBLE) AS prob_elevated,
  CAST(NULL AS DOUBLE) AS prob_stress, CAST(NULL AS DOUBLE) AS hy_oas, CAST(NULL AS DOUBLE) AS stress_composite,
  CAST(NULL AS TIMESTAMP) AS scored_at, 'observations' AS source_relation
FROM observations
UNION ALL
SELECT entity, date, NULL, NULL, NULL, NULL, regime_label, regime_state, prob_compression, prob_elevated,
  prob_stress, hy_oas, stress_composite, scored_at, 'predictions'
FROM predictions
"""

PIVOT_SERIES_COUNTS_SQL = """
SELECT entity, date,
  CAST(sum(CASE WHEN series_name = 'hy_oas' THEN 1 ELSE 0 END) AS BIGINT) AS hy_oas,
  CAST(sum(CASE WHEN series_name = 'ig_oas' THEN 1 ELSE 0 END) AS BIGINT) AS ig_oas,
  CAST(sum(CASE WHEN series_name = 'ted_spread' THEN 1 ELSE 0 END) AS BIGINT) AS ted_spread,
  CAST(sum(CASE WHEN series_name = 'yield_curve' THEN 1 ELSE 0 END) AS BIGINT) AS yield_curve,
  CAST(sum(CASE WHEN series_name = 'vix' THEN 1 ELSE 0 END) AS BIGINT) AS vix
FROM observations GROUP BY entity, date
"""

UNPIVOT_PROBABILITIES_SQL = """
SELECT entity, date, scored_at, 'prob_compression' AS field_name, CAST(prob_compression AS DOUBLE) AS value FROM predictions
UNION ALL SELECT entity, date, scored_at, 'prob_elevated', CAST(prob_elevated AS DOUBLE) FROM predictions
UNION ALL SELECT entity, date, scored_at, 'prob_stress', CAST(prob_stress AS DOUBLE) FROM predictions
"""

COLUMN_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC) AS INTEGER) AS rank, value, n FROM (
  SELECT series_name AS value, count(*) AS n FROM quotes GROUP BY series_name)
ORDER BY n DESC, value ASC LIMIT 10
"""

STAR_SELECT_SQL = """
SELECT entity AS obs_entity, date AS obs_date, series_name AS obs_series_name, series_id AS obs_series_id,
  value AS obs_value
FROM observations
"""

NULLCHECK_TABLE_SQL = """
SELECT entity, nullif(legal_name, '') AS legal_name, nullif(sector, '') AS sector, nullif(country, '') AS country,
  hq_lat, hq_lon, ops_lat, ops_lon, nullif(ir_url, '') AS ir_url, listed_on, is_active
FROM entities
"""

SURROGATE_KEY_SQL = """
SELECT entity, series_name, date, value,
  md5(concat_ws('-', coalesce(entity, ''), coalesce(series_name, ''), coalesce(strftime(date, '%Y-%m-%d'), ''),
                coalesce(CAST(value AS VARCHAR), ''))) AS row_key
FROM observations
"""

SAFE_ARITHMETIC_SQL = """
SELECT entity, date, scored_at,
  coalesce(prob_compression, 0) + coalesce(prob_elevated, 0) + coalesce(prob_stress, 0) AS prob_sum,
  coalesce(prob_stress, 0) - coalesce(prob_compression, 0) - coalesce(prob_elevated, 0) AS prob_margin
FROM predictions
"""

SAFE_DIVIDE_SQL = """
SELECT entity, date, scored_at, prob_stress / nullif(prob_compression, 0) AS stress_odds FROM predictions
"""

WIDTH_BUCKET_HISTOGRAM_SQL = f"""
WITH staged AS (
  SELECT entity, value FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, series_name, date
                                 ORDER BY ingested_at DESC, value DESC NULLS LAST) AS rn
    FROM observations WHERE series_name = 'hy_oas')
  WHERE rn = 1 AND value IS NOT NULL)
SELECT entity,
  CAST(CASE WHEN value < 0 THEN 0 WHEN value >= 20 THEN 21 ELSE floor(value / 20.0 * 20) + 1 END AS BIGINT) AS bucket,
  count(*) AS n_days
FROM staged GROUP BY ALL
"""

HAVERSINE_DISTANCE_SQL = """
SELECT entity,
  2 * 3961 * asin(sqrt(pow(sin((radians(ops_lat) - radians(hq_lat)) / 2), 2)
    + cos(radians(hq_lat)) * cos(radians(ops_lat)) * pow(sin((radians(ops_lon) - radians(hq_lon)) / 2), 2)))
    * 1.60934 AS distance_km
FROM entities
"""

URL_HOST_SQL = """
SELECT entity,
  split_part(split_part(replace(replace(replace(ir_url, 'android-app://', ''), 'http://', ''), 'https://', ''),
                        '/', 1), '?', 1) AS host
FROM entities
"""

URL_PATH_SQL = """
WITH s AS (SELECT entity, replace(replace(ir_url, 'http://', ''), 'https://', '') AS s FROM entities),
p AS (SELECT entity, s, CASE WHEN strpos(s, '/') > 0 THEN strpos(s, '/')
                             WHEN strpos(s, '?') > 0 THEN strpos(s, '?') - 1 ELSE -1 END AS p FROM s)
SELECT entity,
  split_part(CASE WHEN length(s) - p >= length(s) THEN s WHEN length(s) - p <= 0 THEN ''
                  ELSE right(s, CAST(length(s) - p AS INTEGER)) END, '?', 1) AS path
FROM p
"""

URL_PARAMETER_SQL = """
SELECT entity, nullif(split_part(split_part(ir_url, 'id=', 2), '&', 1), '') AS id_value FROM entities
"""
