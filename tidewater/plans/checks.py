"""Data-quality check jobs over the stored tables. Each returns its violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import round_half_away
from tidewater.operators import features as feat
from tidewater.operators import quality as q
from tidewater.plans.common import source, warehouse_for
from tidewater.sources.tables import Warehouse

# Parameters of the checks, kept together so a reader sees every threshold.
HY_RANGE = (0.0, 25.0)
DENIED_SOURCES = ("manual_entry",)
MIN_NON_NULL_SHARE = 0.95
RECENCY_AS_OF = "2026-12-01 00:00:00"
RECENCY_DAYS = 3
ACTIVE_SINCE = "2026-01-01"
OPEN_END = "9999-12-31"
PROBABILITY_TOLERANCE = 1e-6
WAREHOUSE_RULES = (
    q.Rule("series_name_normalized", "quotes", "= lower(trim(series_name))", column="series_name"),
    q.Rule("country_upper_case", "entities", "= upper(country)", column="country"),
    # Stored predictions have three probability columns.
    q.Rule("state_count_storable", "regime_models", "<= 3", column="n_components"),
    q.Rule("loaded_after_date", "observations", "to_date(ingested_at) >= date"),
    q.Rule("failure_explained", "ingestion_runs", "status <> 'failed' or error_message is not null"),
)


def warehouse_rule_report(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                          rules: Sequence[q.Rule] = WAREHOUSE_RULES) -> DataFrame:
    """Failing rows of each rule; the rows themselves are stored as tables ``failing_<rule>``."""
    wh = warehouse_for(spark, root, warehouse)
    counts = []
    for rule in rules:
        failing = wh.replace(f"failing_{rule.name}", q.expression_is_true(wh.read(rule.table), rule.expression, rule.column))
        counts.append(failing.agg(F.count("*").alias("failures")).select(
            F.lit(rule.name).alias("rule_name"), F.lit(rule.table).alias("table_name"),
            F.lit(rule.column).cast("string").alias("column_name"), "failures",
            F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status")))
    return reduce(DataFrame.unionByName, counts)


def _hy_observations(spark, root):
    return source(spark, root, "observations").filter(F.col("series_name") == "hy_oas")


def accepted_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored high-yield values outside [0, 25]; bounds and NULL pass."""
    return q.accepted_range(_hy_observations(spark, root), "value", *HY_RANGE, inclusive=True)


def at_least_one_check(spark: SparkSession, root: str) -> DataFrame:
    """Entity series without a single stored value."""
    return q.at_least_one(source(spark, root, "observations"), "value", ["entity", "series_name"])


def cardinality_equality_check(spark: SparkSession, root: str) -> DataFrame:
    """(entity, row count) pairs found only in stored observations or only in quotes."""
    return q.cardinality_equality(source(spark, root, "observations"), "entity", source(spark, root, "quotes"),
                                  "entity", names=("observations", "quotes"), value_name="entity")


def _prediction_counts(spark, root, op):
    preds = source(spark, root, "predictions")
    return op(preds, _hy_observations(spark, root), ["entity"]).withColumnsRenamed(
        {"count_a": "n_predictions", "count_b": "n_observations"})


def equal_rowcount_check(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose prediction count differs from their high-yield observation count."""
    return _prediction_counts(spark, root, q.equal_rowcount).select(
        "entity", "n_predictions", "n_observations", "difference")


def fewer_rows_than_check(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, whether predictions have strictly fewer rows than high-yield observations."""
    return _prediction_counts(spark, root, q.fewer_rows_than).select(
        "entity", "n_predictions", "n_observations", "row_count_delta")


def equality_check(spark: SparkSession, root: str) -> DataFrame:
    """High-yield spread of stored predictions against the feature mart, to two decimals."""
    preds = source(spark, root, "predictions").select("entity", "date", "hy_oas")
    mart = feat.feature_mart(source(spark, root, "observations")).select("entity", "date", "hy_oas")
    return q.equality(preds, mart, precision=2, round_fn=round_half_away)


def expression_is_true_check(spark: SparkSession, root: str) -> DataFrame:
    """Predictions whose probabilities do not add up to one."""
    expr = (f"abs(coalesce(prob_compression, 0) + coalesce(prob_elevated, 0) + coalesce(prob_stress, 0) - 1)"
            f" <= {PROBABILITY_TOLERANCE}")
    return q.expression_is_true(source(spark, root, "predictions"), expr)


def mutually_exclusive_ranges_check(spark: SparkSession, root: str) -> DataFrame:
    """Rating spells of one entity and agency that are inverted, empty or overlapping."""
    return q.mutually_exclusive_ranges(source(spark, root, "ratings"), "valid_from", "valid_to",
                                       ["entity", "agency"], gaps="allowed",
                                       zero_length_range_allowed=False, open_upper=F.to_date(F.lit(OPEN_END)))


def not_accepted_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Quote sources on the deny list."""
    return q.not_accepted_values(source(spark, root, "quotes"), "source", DENIED_SOURCES)


def not_constant_check(spark: SparkSession, root: str) -> DataFrame:
    """Entity series whose stored values never change."""
    return q.not_constant(source(spark, root, "observations"), "value", ["entity", "series_name"])


def not_empty_string_check(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose sector is empty or blank."""
    return q.not_empty_string(source(spark, root, "entities"), "sector", True).select("entity", "sector")


def not_null_proportion_check(spark: SparkSession, root: str) -> DataFrame:
    """Entity series with less than 95 percent of values present."""
    return q.not_null_proportion(source(spark, root, "observations"), "value", MIN_NON_NULL_SHARE, 1.0,
                                 ["entity", "series_name"])


def relationships_where_check(spark: SparkSession, root: str) -> DataFrame:
    """Recent predictions whose entity is not an active entity."""
    orphans = q.relationships_where(source(spark, root, "predictions"), "entity", source(spark, root, "entities"),
                                    "entity", from_condition=F.col("date") >= F.to_date(F.lit(ACTIVE_SINCE)),
                                    to_condition=F.col("is_active"))
    return orphans.select("entity", "date")


def recency_check(spark: SparkSession, root: str) -> DataFrame:
    """Entity series whose newest stored date is more than three days before the as-of time."""
    return q.recency(source(spark, root, "observations"), "date", "DAY", RECENCY_DAYS, RECENCY_AS_OF,
                     ignore_time_component=True, by=["entity", "series_name"])


def sequential_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Registry versions that do not follow the previous version of the model by one."""
    models = source(spark, root, "regime_models").select("model_name", "version")
    return q.sequential_values(models, "version", 1, by=["model_name"]).select(
        "model_name", "version", "previous_version")


def unique_combination_check(spark: SparkSession, root: str) -> DataFrame:
    """Entity, series and date combinations stored more than once."""
    return q.unique_combination_of_columns(source(spark, root, "observations"), ["entity", "series_name", "date"])


# ---------------------------------------------------------------------------
# The same results in SQL
# ---------------------------------------------------------------------------

ACCEPTED_RANGE_CHECK_SQL = """
SELECT * FROM observations WHERE series_name = 'hy_oas' AND (value < 0 OR value > 25)
"""

AT_LEAST_ONE_CHECK_SQL = """
SELECT entity, series_name, count(*) AS n_rows FROM observations GROUP BY entity, series_name
HAVING count(value) = 0
"""

CARDINALITY_EQUALITY_CHECK_SQL = """
WITH a AS (SELECT entity, count(*) AS n_rows FROM observations GROUP BY entity),
b AS (SELECT entity, count(*) AS n_rows FROM quotes GROUP BY entity)
SELECT 'observations' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'quotes' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

_COUNTS_SQL = """
WITH a AS (SELECT entity, count(*) AS n FROM predictions GROUP BY entity),
b AS (SELECT entity, count(*) AS n FROM observations WHERE series_name = 'hy_oas' GROUP BY entity)
"""

EQUAL_ROWCOUNT_CHECK_SQL = _COUNTS_SQL + """
SELECT a.entity, a.n AS n_predictions, b.n AS n_observations, abs(a.n - b.n) AS difference
FROM a JOIN b ON a.entity = b.entity WHERE a.n <> b.n
"""

FEWER_ROWS_THAN_CHECK_SQL = _COUNTS_SQL + """
SELECT coalesce(a.entity, b.entity) AS entity, a.n AS n_predictions, b.n AS n_observations,
  CAST(CASE WHEN a.n IS NULL OR b.n IS NULL THEN 0 WHEN a.n > b.n THEN a.n - b.n
            WHEN a.n = b.n THEN 1 ELSE 0 END AS BIGINT) AS row_count_delta
FROM a FULL OUTER JOIN b ON a.entity = b.entity
"""

EQUALITY_CHECK_SQL = f"""
WITH a AS (SELECT DISTINCT entity, date, round(hy_oas, 2) AS hy_oas FROM predictions),
b AS (SELECT DISTINCT entity, date, round(hy_oas, 2) AS hy_oas FROM feature_mart)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

EXPRESSION_IS_TRUE_CHECK_SQL = """
SELECT * FROM predictions
WHERE NOT (abs(coalesce(prob_compression, 0) + coalesce(prob_elevated, 0) + coalesce(prob_stress, 0) - 1) <= 1e-6)
"""

MUTUALLY_EXCLUSIVE_RANGES_CHECK_SQL = """
WITH r AS (SELECT entity, agency, valid_from AS lower_bound, coalesce(valid_to, DATE '9999-12-31') AS upper_bound
           FROM ratings),
n AS (SELECT *, lead(lower_bound) OVER (PARTITION BY entity, agency ORDER BY lower_bound, upper_bound)
        AS next_lower_bound FROM r)
SELECT * FROM n
WHERE NOT (coalesce(lower_bound < upper_bound, false)
           AND (next_lower_bound IS NULL OR coalesce(upper_bound <= next_lower_bound, false)))
"""

NOT_ACCEPTED_VALUES_CHECK_SQL = """
SELECT DISTINCT source FROM quotes WHERE source IN ('manual_entry')
"""

NOT_CONSTANT_CHECK_SQL = """
SELECT entity, series_name, min(value) AS value FROM observations GROUP BY entity, series_name
HAVING count(DISTINCT value) = 1
"""

NOT_EMPTY_STRING_CHECK_SQL = """
SELECT entity, sector FROM entities WHERE trim(sector) = ''
"""

NOT_NULL_PROPORTION_CHECK_SQL = """
SELECT * FROM (SELECT entity, series_name, CAST(count(value) AS DOUBLE) / count(*) AS share
               FROM observations GROUP BY entity, series_name)
WHERE share < 0.95 OR share > 1.0
"""

RELATIONSHIPS_WHERE_CHECK_SQL = """
SELECT p.entity, p.date FROM predictions p
WHERE p.date >= DATE '2026-01-01' AND p.entity IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM entities e WHERE e.is_active AND e.entity = p.entity)
"""

RECENCY_CHECK_SQL = """
SELECT entity, series_name, max(date) AS most_recent, DATE '2026-11-28' AS threshold
FROM observations GROUP BY entity, series_name HAVING max(date) < DATE '2026-11-28'
"""

SEQUENTIAL_VALUES_CHECK_SQL = """
SELECT model_name, version, previous_version FROM (
  SELECT model_name, version, lag(version) OVER (PARTITION BY model_name ORDER BY version) AS previous_version
  FROM regime_models)
WHERE previous_version IS NOT NULL AND version <> previous_version + 1
"""

UNIQUE_COMBINATION_CHECK_SQL = """
SELECT entity, series_name, date, count(*) AS n_rows FROM observations
GROUP BY entity, series_name, date HAVING count(*) > 1
"""

WAREHOUSE_RULE_REPORT_SQL = """
WITH r AS (
  SELECT 'series_name_normalized' AS rule_name, 'quotes' AS table_name, 'series_name' AS column_name,
    count(*) FILTER (WHERE series_name <> lower(trim(series_name))) AS failures FROM quotes
  UNION ALL SELECT 'country_upper_case', 'entities', 'country', count(*) FILTER (WHERE country <> upper(country)) FROM entities
  UNION ALL SELECT 'state_count_storable', 'regime_models', 'n_components', count(*) FILTER (WHERE n_components > 3) FROM regime_models
  UNION ALL SELECT 'loaded_after_date', 'observations', NULL, count(*) FILTER (WHERE CAST(ingested_at AS DATE) < date) FROM observations
  UNION ALL SELECT 'failure_explained', 'ingestion_runs', NULL,
    count(*) FILTER (WHERE status = 'failed' AND error_message IS NULL) FROM ingestion_runs)
SELECT *, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM r
"""
