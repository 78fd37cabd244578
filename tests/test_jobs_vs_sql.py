"""Every read-only job against its SQL statement, on the sample and the odd tables."""

from __future__ import annotations

import pytest
from frames import assert_same_rows, duckdb_rows, spark_rows

from tidewater.plans import checks, features, loading, modeling, reports, reshaping

CASES = [
    (reports.regimes_by_rating, reports.REGIMES_BY_RATING_SQL),
    (reports.sector_stress_breadth, reports.SECTOR_STRESS_BREADTH_SQL),
    (reports.regime_change_alert, reports.REGIME_CHANGE_ALERT_SQL),
    (modeling.model_version_drift, modeling.MODEL_VERSION_DRIFT_SQL),
    (modeling.label_states, modeling.LABEL_STATES_SQL),
    (modeling.regime_profiles, modeling.REGIME_PROFILES_SQL),
    (modeling.model_training_summary, modeling.MODEL_TRAINING_SUMMARY_SQL),
    (modeling.latest_models, modeling.LATEST_MODELS_SQL),
    (reports.current_regime, reports.CURRENT_REGIME_SQL),
    (reports.regime_distribution, reports.REGIME_DISTRIBUTION_SQL),
    (reports.regime_confidence, reports.REGIME_CONFIDENCE_SQL),
    (reports.recent_predictions, reports.RECENT_PREDICTIONS_SQL),
    (reports.regime_spells, reports.REGIME_SPELLS_SQL),
    (reports.regime_transitions, reports.REGIME_TRANSITIONS_SQL),
    (reports.regime_duration_summary, reports.REGIME_DURATION_SUMMARY_SQL),
    (checks.accepted_range_check, checks.ACCEPTED_RANGE_CHECK_SQL),
    (checks.at_least_one_check, checks.AT_LEAST_ONE_CHECK_SQL),
    (checks.cardinality_equality_check, checks.CARDINALITY_EQUALITY_CHECK_SQL),
    (checks.equal_rowcount_check, checks.EQUAL_ROWCOUNT_CHECK_SQL),
    (checks.fewer_rows_than_check, checks.FEWER_ROWS_THAN_CHECK_SQL),
    (checks.equality_check, checks.EQUALITY_CHECK_SQL),
    (checks.expression_is_true_check, checks.EXPRESSION_IS_TRUE_CHECK_SQL),
    (checks.mutually_exclusive_ranges_check, checks.MUTUALLY_EXCLUSIVE_RANGES_CHECK_SQL),
    (checks.not_accepted_values_check, checks.NOT_ACCEPTED_VALUES_CHECK_SQL),
    (checks.not_constant_check, checks.NOT_CONSTANT_CHECK_SQL),
    (checks.not_empty_string_check, checks.NOT_EMPTY_STRING_CHECK_SQL),
    (checks.not_null_proportion_check, checks.NOT_NULL_PROPORTION_CHECK_SQL),
    (checks.relationships_where_check, checks.RELATIONSHIPS_WHERE_CHECK_SQL),
    (checks.recency_check, checks.RECENCY_CHECK_SQL),
    (checks.sequential_values_check, checks.SEQUENTIAL_VALUES_CHECK_SQL),
    (checks.unique_combination_check, checks.UNIQUE_COMBINATION_CHECK_SQL),
    (loading.daily_quote_averages, loading.DAILY_QUOTE_AVERAGES_SQL),
    (loading.validate_extract, loading.VALIDATE_EXTRACT_SQL),
    (loading.load_missed_days, loading.LOAD_MISSED_DAYS_SQL),
    (checks.warehouse_rule_report, checks.WAREHOUSE_RULE_REPORT_SQL),
    (loading.high_water_marks, loading.HIGH_WATER_MARKS_SQL),
    (loading.series_coverage, loading.SERIES_COVERAGE_SQL),
    (loading.recent_ingestion_runs, loading.RECENT_INGESTION_RUNS_SQL),
    (reshaping.deduplicate_quotes, reshaping.DEDUPLICATE_QUOTES_SQL),
    (reshaping.union_relations, reshaping.UNION_RELATIONS_SQL),
    (reshaping.union_by_pattern, reshaping.UNION_BY_PATTERN_SQL),
    (reshaping.pivot_series_counts, reshaping.PIVOT_SERIES_COUNTS_SQL),
    (reshaping.unpivot_probabilities, reshaping.UNPIVOT_PROBABILITIES_SQL),
    (reshaping.column_values, reshaping.COLUMN_VALUES_SQL),
    (reshaping.star_select, reshaping.STAR_SELECT_SQL),
    (reshaping.nullcheck_table, reshaping.NULLCHECK_TABLE_SQL),
    (reshaping.surrogate_key, reshaping.SURROGATE_KEY_SQL),
    (reshaping.safe_arithmetic, reshaping.SAFE_ARITHMETIC_SQL),
    (reshaping.safe_divide, reshaping.SAFE_DIVIDE_SQL),
    (reshaping.width_bucket_histogram, reshaping.WIDTH_BUCKET_HISTOGRAM_SQL),
    (reshaping.haversine_distance, reshaping.HAVERSINE_DISTANCE_SQL),
    (reshaping.url_host, reshaping.URL_HOST_SQL),
    (reshaping.url_path, reshaping.URL_PATH_SQL),
    (reshaping.url_parameter, reshaping.URL_PARAMETER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    extra = {"feature_mart": spark_rows(features.build_feature_mart(spark, root))} if "feature_mart" in sql else {}
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root, extra), rel=1e-9, abs_tol=1e-12)
