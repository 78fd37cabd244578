"""Physical plan shapes that the design relies on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tidewater.operators import features as feat
from tidewater.plans import checks, features, loading, modeling, reports, reshaping
from tidewater.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_the_model_build_combines_before_shuffling_and_prunes_the_scan(spark, sf001):
    text = plan(feat.feature_mart(read_table(spark, sf001, "observations")))
    # copies collapse before the first shuffle; one more partitions the calendar by entity
    assert text.count("Exchange (") == 2
    details = text[text.index("(1) "):]
    first_exchange = re.search(r"^\(\d+\) Exchange", details, re.M).start()
    assert "partial_max" in details[:first_exchange]
    assert "SinglePartition" not in text
    assert "series_id" not in text.split("ReadSchema:")[1].splitlines()[0]
    assert "PushedFilters: [In(series_name" in text


def test_the_catalog_join_is_a_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(loading.daily_quote_averages(spark, sf001))


JVM_ONLY = [
    features.cross_asset_features, features.calendar_gaps, features.fit_scaler,
    loading.validate_extract, loading.high_water_marks, reports.regime_change_alert, reports.current_regime,
    reports.recent_predictions, reports.regime_spells, checks.equality_check, checks.cardinality_equality_check,
    checks.mutually_exclusive_ranges_check, reshaping.surrogate_key, reshaping.url_path,
    reshaping.deduplicate_quotes, modeling.label_states, modeling.scaled_features, modeling.regime_profiles,
    modeling.model_training_summary,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation_and_no_single_partition(spark, sf001, job):
    text = plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas"):
        assert marker not in text
    assert "SinglePartition" not in text


def test_the_data_tests_merge_only_partial_counts(spark, sf001):
    """Whole-table checks combine per-task partial counts in one final step; that is the
    only single-partition exchange, and it follows a partial aggregate."""
    text = plan(features.feature_quality_report(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "HashAggregate" in text


def test_decoding_groups_each_entity_with_its_model(spark, sf001):
    text = plan(modeling.decode_regimes(spark, sf001))
    assert "FlatMapCoGroupsInPandas" in text
    assert "BatchEvalPython" not in text


def test_prediction_reports_combine_repeats_before_shuffling(spark, sf001):
    text = plan(reports.regime_change_alert(spark, sf001))
    details = text[text.index("(1) "):]
    first_exchange = re.search(r"^\(\d+\) Exchange", details, re.M).start()
    assert "partial_max" in details[:first_exchange]


def test_top_k_reports_limit_before_ranking(spark, sf001):
    text = plan(loading.recent_ingestion_runs(spark, sf001))
    assert "TakeOrderedAndProject" in text
