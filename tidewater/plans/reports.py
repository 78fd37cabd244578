"""Jobs that report on stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import regimes as rg
from tidewater.plans.common import source


def regime_change_alert(spark: SparkSession, root: str) -> DataFrame:
    """An alert for each entity whose two latest scored days changed regime."""
    return rg.regime_change_alert(source(spark, root, "predictions"))


def current_regime(spark: SparkSession, root: str) -> DataFrame:
    """Current regime per entity with rounded probabilities and spread."""
    return rg.current_regime(source(spark, root, "predictions"))


def regime_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Days spent in each regime per entity."""
    return rg.regime_distribution(source(spark, root, "predictions"))


def regime_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Largest state probability of every stored prediction."""
    return rg.regime_confidence(source(spark, root, "predictions"))


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The five latest predictions of each entity."""
    return rg.recent_predictions(source(spark, root, "predictions"), 5)


def regime_spells(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive runs of one regime per entity with their first and last date."""
    return rg.regime_spells(source(spark, root, "predictions"))


def regime_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Observed day-to-day regime transitions per entity, counted and as shares."""
    return rg.regime_transitions(source(spark, root, "predictions"))


def regime_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number, mean and longest length of each regime's spells per entity."""
    return rg.regime_duration_summary(source(spark, root, "predictions"))


def regimes_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Days and mean spread per agency, rating in force and regime."""
    return rg.regimes_by_rating(source(spark, root, "predictions"), source(spark, root, "ratings"))


def sector_stress_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sector's scored entities in stress, per day."""
    return rg.sector_stress_breadth(source(spark, root, "predictions"), source(spark, root, "entities"))


# ---------------------------------------------------------------------------
# The same results in SQL
# ---------------------------------------------------------------------------

REDUCED_PREDICTIONS_SQL = """
SELECT entity, date, regime_label, regime_state, prob_compression, prob_elevated, prob_stress,
  hy_oas, stress_composite, scored_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY entity, date
        ORDER BY scored_at DESC, regime_label DESC, regime_state DESC,
          prob_compression DESC NULLS LAST, prob_elevated DESC NULLS LAST, prob_stress DESC NULLS LAST,
          hy_oas DESC NULLS LAST, stress_composite DESC NULLS LAST) AS rn
      FROM predictions)
WHERE rn = 1
"""

REGIME_CHANGE_ALERT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY date DESC) AS rn
           FROM ({REDUCED_PREDICTIONS_SQL})),
pair AS (
  SELECT a.entity, a.date AS change_date, b.regime_label AS previous_label, a.regime_label AS current_label,
    greatest(coalesce(a.prob_compression, 0), coalesce(a.prob_elevated, 0), coalesce(a.prob_stress, 0)) AS confidence
  FROM r a JOIN r b ON a.entity = b.entity AND a.rn = 1 AND b.rn = 2
  WHERE a.regime_label <> b.regime_label)
SELECT *, printf('Credit regime shift: %s -> %s as of %s (confidence %.2f)',
  previous_label, current_label, strftime(change_date, '%Y-%m-%d'), confidence) AS message
FROM pair
"""

CURRENT_REGIME_SQL = f"""
SELECT entity, date, regime_label, round(prob_compression, 3) AS prob_compression,
  round(prob_elevated, 3) AS prob_elevated, round(prob_stress, 3) AS prob_stress, round(hy_oas, 3) AS hy_oas
FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY date DESC) AS rn
      FROM ({REDUCED_PREDICTIONS_SQL}))
WHERE rn = 1
"""

REGIME_DISTRIBUTION_SQL = f"""
SELECT entity, regime_label, count(*) AS n_days FROM ({REDUCED_PREDICTIONS_SQL}) GROUP BY entity, regime_label
"""

REGIME_CONFIDENCE_SQL = """
SELECT entity, date, scored_at, regime_label,
  greatest(coalesce(prob_compression, 0), coalesce(prob_elevated, 0), coalesce(prob_stress, 0)) AS confidence
FROM predictions
"""

RECENT_PREDICTIONS_SQL = f"""
SELECT entity, CAST(rank AS INTEGER) AS rank, date, regime_label, regime_state, prob_compression,
  prob_elevated, prob_stress, hy_oas, stress_composite, scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY date DESC) AS rank
      FROM ({REDUCED_PREDICTIONS_SQL}))
WHERE rank <= 5
"""

REGIME_SPELLS_SQL = f"""
WITH r AS ({REDUCED_PREDICTIONS_SQL}),
s AS (SELECT entity, date, regime_label,
        CASE WHEN lag(regime_label) OVER (PARTITION BY entity ORDER BY date) IS NOT DISTINCT FROM regime_label
             THEN 0 ELSE 1 END AS new_spell FROM r),
n AS (SELECT *, sum(new_spell) OVER (PARTITION BY entity ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM s)
SELECT entity, CAST(spell AS INTEGER) AS spell, min(regime_label) AS regime_label, min(date) AS start_date,
  max(date) AS end_date, count(*) AS n_days
FROM n GROUP BY entity, spell
"""

REGIME_TRANSITIONS_SQL = f"""
WITH r AS ({REDUCED_PREDICTIONS_SQL}),
m AS (SELECT entity, lag(regime_label) OVER (PARTITION BY entity ORDER BY date) AS from_label,
        regime_label AS to_label FROM r),
c AS (SELECT entity, from_label, to_label, count(*) AS n_moves FROM m WHERE from_label IS NOT NULL
      GROUP BY entity, from_label, to_label)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY entity, from_label) AS share FROM c
"""

REGIME_DURATION_SUMMARY_SQL = f"""
SELECT entity, regime_label, count(*) AS n_spells, avg(n_days) AS mean_days, max(n_days) AS longest_days,
  sum(n_days) AS total_days
FROM ({REGIME_SPELLS_SQL}) GROUP BY entity, regime_label
"""

REGIMES_BY_RATING_SQL = """
WITH days AS (
  SELECT entity, date, regime_label, hy_oas FROM predictions
  QUALIFY row_number() OVER (PARTITION BY entity, date ORDER BY scored_at DESC, regime_label DESC, hy_oas DESC NULLS LAST) = 1),
rated AS (
  SELECT d.*, r.agency, r.rating FROM days d JOIN ratings r
    ON r.entity = d.entity AND r.valid_from <= d.date AND coalesce(r.valid_to > d.date, true)
  QUALIFY row_number() OVER (PARTITION BY d.entity, d.date, r.agency
    ORDER BY r.valid_from DESC, r.valid_to DESC NULLS FIRST, r.rating DESC) = 1)
SELECT agency, rating, regime_label, count(*) AS n_days, count(DISTINCT entity) AS n_entities,
  avg(hy_oas) FILTER (WHERE NOT isnan(hy_oas)) AS mean_hy_oas
FROM rated GROUP BY ALL
"""

SECTOR_STRESS_BREADTH_SQL = """
WITH days AS (
  SELECT entity, date, regime_label FROM predictions
  QUALIFY row_number() OVER (PARTITION BY entity, date ORDER BY scored_at DESC, regime_label DESC) = 1)
SELECT coalesce(nullif(lower(trim(e.sector, ' ')), ''), 'unknown') AS sector, date, count(*) AS n_entities,
  count(*) FILTER (WHERE regime_label = 'stress') AS n_stress,
  count(*) FILTER (WHERE regime_label = 'stress') / count(*) AS stress_share
FROM days LEFT JOIN entities e USING (entity) GROUP BY ALL
"""
