"""Edge cases of the operators on small frames built here (all values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.config import FEATURE_COLS
from tidewater.operators import features as feat
from tidewater.operators import ingest as ing
from tidewater.operators import models as md
from tidewater.operators import quality as q
from tidewater.operators import regimes as rg
from tidewater.operators import timeseries as ts
from tidewater.schemas import OBSERVATIONS, PREDICTIONS, REGIME_MODELS

D0 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 6, 1)


def obs(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS)


def business_days(n, start=D0):
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def full_history(spark, n, entity="E1", hy=None):
    """n business days of all five series with varying values."""
    rows = []
    for i, d in enumerate(business_days(n)):
        vals = {"hy_oas": hy(i) if hy else 4 + 0.01 * ((i * 7) % 13), "ig_oas": 1 + 0.01 * ((i * 5) % 11),
                "vix": 15 + 0.1 * ((i * 3) % 17), "yield_curve": -0.5 + 0.01 * ((i * 11) % 19),
                "ted_spread": 0.3}
        for s, v in vals.items():
            rows.append((entity, d, s, s.upper(), float(v), T0))
    return obs(spark, rows)


def test_newer_null_hides_the_older_value(spark):
    df = obs(spark, [("E1", D0, "hy_oas", "H", 4.0, T0), ("E1", D0, "hy_oas", "H", None, T0 + dt.timedelta(days=1)),
                     ("E1", D0 + dt.timedelta(days=1), "hy_oas", "H", 5.0, T0)])
    staged = ts.stage_series(df).collect()
    assert [(r.date, r.value) for r in staged] == [(D0 + dt.timedelta(days=1), 5.0)]


def test_tied_revisions_keep_the_largest_value(spark):
    df = obs(spark, [("E1", D0, "hy_oas", "H", 4.0, T0), ("E1", D0, "hy_oas", "H", 4.5, T0),
                     ("E1", D0, "hy_oas", "H", None, T0), ("E1", D0, "hy_oas", "H", 4.5, T0)])
    assert ts.latest_revision(df).collect()[0].value == 4.5


def test_forward_fill_carries_the_last_value(spark):
    df = obs(spark, [("E1", D0 + dt.timedelta(days=i), "vix", "V", v, T0) for i, v in enumerate([None, 2.0, None, None, 3.0])])
    filled = ts.forward_fill(df, ["entity", "series_name"], "date", ["value"]).orderBy("date").collect()
    assert [r.value_filled for r in filled] == [None, 2.0, 2.0, 2.0, 3.0]


def test_late_rows_are_not_loaded_and_unseen_series_load_in_full(spark):
    stored = obs(spark, [("E1", D0 + dt.timedelta(days=5), "hy_oas", "H", 4.0, T0)])
    incoming = spark.createDataFrame(
        [("E1", "hy_oas", D0 + dt.timedelta(days=5), "H", 9.0), ("E1", "hy_oas", D0 + dt.timedelta(days=3), "H", 9.0),
         ("E1", "hy_oas", D0 + dt.timedelta(days=6), "H", 9.0), ("E1", "vix", D0, "V", 20.0),
         ("E1", "vix", D0 + dt.timedelta(days=1), "V", 21.0)],
        "entity string, series_name string, date date, series_id string, value double")
    kept = ing.new_rows(incoming, ing.high_water_marks(stored)).collect()
    assert sorted((r.series_name, r.date.day) for r in kept) == [("hy_oas", 7), ("vix", 1), ("vix", 2)]


def daily(spark, rows):
    return spark.createDataFrame(rows, "entity string, series_name string, date date, series_id string, value double")


def test_null_share_of_exactly_forty_percent_passes(spark):
    five = [("E1", "vix", D0 + dt.timedelta(days=i), "V", None if i < 2 else 1.0) for i in range(5)]
    six = [("E2", "vix", D0 + dt.timedelta(days=i), "V", None if i < 3 else 1.0) for i in range(6)]
    got = {r.entity: r.passed for r in ing.validate_extract(daily(spark, five + six)).collect()}
    assert got == {"E1": True, "E2": False}


def test_negative_values_fail_only_the_high_yield_extract(spark):
    rows = [("E1", "hy_oas", D0, "H", -0.1), ("E2", "ig_oas", D0, "I", -0.1), ("E3", "yield_curve", D0, "Y", -0.1)]
    got = {r.entity: r.passed for r in ing.validate_extract(daily(spark, rows)).collect()}
    assert got == {"E1": False, "E2": True, "E3": True}
    staged = daily(spark, rows)
    assert [r.entity for r in q.check_non_negative(staged.filter(F.col("series_name") == "ig_oas"), "value").collect()] == ["E2"]


def test_missing_or_non_positive_ig_gives_null_ratio_and_no_mart_row(spark):
    rows = [("E1", D0, "hy_oas", "H", 4.0, T0), ("E1", D0 + dt.timedelta(days=1), "hy_oas", "H", 4.1, T0),
            ("E1", D0 + dt.timedelta(days=1), "ig_oas", "I", 0.0, T0),
            ("E1", D0 + dt.timedelta(days=2), "hy_oas", "H", 4.2, T0),
            ("E1", D0 + dt.timedelta(days=2), "ig_oas", "I", -1.0, T0)]
    spreads = feat.spread_features(obs(spark, rows)).orderBy("date").collect()
    assert [r.ig_oas for r in spreads] == [None, 0.0, -1.0]
    assert [r.hy_ig_spread_ratio for r in spreads] == [None, None, None]
    assert feat.feature_mart(obs(spark, rows), warmup=0).count() == 0


def test_constant_series_and_single_rows_give_null_zscores(spark):
    rows = [("E1", d, "hy_oas", "H", 3.0, T0) for d in business_days(4)] + [("E2", D0, "hy_oas", "H", 3.0, T0)]
    spreads = feat.spread_features(obs(spark, rows)).collect()
    assert all(r.hy_oas_zscore_252d is None for r in spreads)
    assert all(r.hy_oas_vol_21d is None or r.hy_oas_vol_21d == 0.0 for r in spreads)


@pytest.mark.parametrize("n,expected", [(252, 0), (253, 1), (260, 8)])
def test_warm_up_counts_calendar_rows(spark, n, expected):
    assert feat.feature_mart(full_history(spark, n)).count() == expected


def test_rows_after_a_gap_in_completeness_are_kept(spark):
    base = full_history(spark, 260)
    gap_day = business_days(256)[-1]
    holed = base.filter(~((F.col("date") == F.lit(gap_day)) & (F.col("series_name") == "vix")))
    dates = [r.date for r in feat.feature_mart(holed).collect()]
    assert gap_day not in dates and len(dates) == 7


def test_entities_do_not_affect_each_other(spark):
    one = full_history(spark, 270, "E1")
    other = full_history(spark, 300, "E2", hy=lambda i: 6 + 0.02 * (i % 9))
    alone = {r.date: r for r in feat.feature_mart(one).collect()}
    together = {r.date: r for r in feat.feature_mart(one.unionByName(other)).filter(F.col("entity") == "E1").collect()}
    assert alone == together


def prediction(entity, day, label, pc=0.5, pe=None, ps=0.5, scored=T0):
    return (entity, D0 + dt.timedelta(days=day), label, 0, pc, pe, ps, 4.0, 0.1, scored)


def test_alerts_need_two_days_and_a_change(spark):
    rows = [prediction("ONE", 0, "stress"),
            prediction("SAME", 0, "stress"), prediction("SAME", 1, "stress"),
            prediction("DIFF", 0, "compression"), prediction("DIFF", 1, "stress", pc=0.2, ps=0.8)]
    alerts = rg.regime_change_alert(spark.createDataFrame(rows, PREDICTIONS)).collect()
    assert [(a.entity, a.previous_label, a.current_label) for a in alerts] == [("DIFF", "compression", "stress")]
    assert alerts[0].message == "Credit regime shift: compression -> stress as of 2024-01-02 (confidence 0.80)"


def test_repeats_of_a_day_count_once_and_the_latest_score_wins(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [prediction("E1", 0, "stress"), prediction("E1", 0, "stress"),
            prediction("E1", 1, "stress"), prediction("E1", 1, "compression", scored=later)]
    dist = {r.regime_label: r.n_days for r in rg.regime_distribution(spark.createDataFrame(rows, PREDICTIONS)).collect()}
    assert dist == {"stress": 1, "compression": 1}


def model_row(k, hy_means, version=1, name="regime_hmm__e1"):
    means = [[float(m)] + [0.0] * 5 for m in hy_means]
    cov = [[1.0 if i == j else 0.0 for j in range(6)] for i in range(6)]
    return (name, "E1", version, T0, k, list(FEATURE_COLS), [1.0 / k] * k, [[1.0 / k] * k for _ in range(k)],
            means, [cov] * k, [0.0] * 6, [1.0] * 6, "{}")


def test_state_labels_by_count_and_tie(spark):
    models = spark.createDataFrame([model_row(2, [1.0, -1.0], 1), model_row(3, [0.0, 2.0, 0.0], 2),
                                    model_row(4, [3.0, 2.0, 1.0, 0.0], 3), model_row(5, [0.0, 1.0, 2.0, 3.0, 4.0], 4)],
                                   REGIME_MODELS)
    labels = {r.version: r.labels for r in md.with_state_labels(models).collect()}
    assert labels[1] == ["stress", "compression"]
    assert labels[2] == ["compression", "stress", "elevated"]
    assert labels[3] == ["stress", "wide", "elevated", "compression"]
    assert labels[4] == [f"regime_{i}" for i in range(1, 6)]


def test_latest_model_is_highest_version_then_latest_creation(spark):
    a = model_row(2, [0.0, 1.0], 3)
    b = list(model_row(3, [0.0, 1.0, 2.0], 3))
    b[3] = T0 + dt.timedelta(days=1)
    c = model_row(2, [0.0, 1.0], 2)
    latest = md.latest_models(spark.createDataFrame([a, tuple(b), c], REGIME_MODELS)).collect()
    assert [(r.version, r.n_components) for r in latest] == [(3, 3)]


def test_quality_report_blocks_on_errors_only(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "id int, v int")
    warn = q.quality_report([q.Check("v_present", "warn", table=df, failing=F.col("v").isNull())]).collect()
    assert [(r.status, r.blocking) for r in warn] == [("warn", False)]
    err = q.quality_report([q.Check("v_present", "warn", table=df, failing=F.col("v").isNull()),
                            q.Check("v_small", "error", table=df, failing=F.col("v") > 3)]).collect()
    assert {r.check_name: (r.status, r.blocking) for r in err} == {"v_present": ("warn", True),
                                                                   "v_small": ("error", True)}


def test_mutually_exclusive_ranges_flags_overlap_inversion_and_empty(spark):
    rows = [("A", D0, D0 + dt.timedelta(days=5)), ("A", D0 + dt.timedelta(days=5), None),
            ("B", D0, D0 + dt.timedelta(days=5)), ("B", D0 + dt.timedelta(days=3), D0 + dt.timedelta(days=9)),
            ("C", D0 + dt.timedelta(days=2), D0), ("D", D0, D0)]
    df = spark.createDataFrame(rows, "k string, lo date, hi date")
    bad = q.mutually_exclusive_ranges(df, "lo", "hi", ["k"], open_upper=F.to_date(F.lit("9999-12-31"))).collect()
    assert sorted(r.k for r in bad) == ["B", "C", "D"]


def test_sequential_values_flag_gaps_and_repeats(spark):
    df = spark.createDataFrame([("m", 1), ("m", 2), ("m", 4), ("m", 4), ("n", 7)], "name string, version int")
    bad = q.sequential_values(df, "version", by=["name"]).collect()
    assert sorted((r.version, r.previous_version) for r in bad) == [(4, 2), (4, 4)]


def test_check_thresholds_and_row_filters(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5)], "id int, v int")
    report = q.quality_report([
        q.Check("two_allowed", "error", table=df, failing=F.col("v").isNull(), threshold=2),
        q.Check("filtered", "error", table=df, failing=F.col("v").isNull(), where=F.col("id") > 1),
    ]).collect()
    got = {r.check_name: (r.failures, r.status, r.blocking) for r in report}
    assert got == {"two_allowed": (2, "pass", True), "filtered": (1, "error", True)}


def test_combine_series_stacks_extracts(spark):
    a = spark.createDataFrame([("E1", "hy_oas", 1.0)], "entity string, series_name string, value double")
    b = spark.createDataFrame([(2.0, "vix", "E1")], "value double, series_name string, entity string")
    assert sorted(r.series_name for r in ing.combine_series([a, b]).collect()) == ["hy_oas", "vix"]


def test_identical_ranges_overlap_all_but_the_last_copy(spark):
    rows = [("E", D0, D0 + dt.timedelta(days=5))] * 3 + [("E", D0 + dt.timedelta(days=5), None)]
    df = spark.createDataFrame(rows, "k string, lo date, hi date")
    bad = q.mutually_exclusive_ranges(df, "lo", "hi", ["k"], open_upper=F.to_date(F.lit("9999-12-31"))).collect()
    assert sorted((r.lower_bound, r.next_lower_bound) for r in bad) == [(D0, D0), (D0, D0)]


def test_version_drift_matches_states_by_label(spark):
    first = model_row(3, [0.0, 2.0, 1.0], 1)
    renumbered = list(model_row(3, [2.0, 1.0, 0.0], 2))  # same states, listed in another order
    renumbered[3] = T0 + dt.timedelta(days=1)
    moved = list(model_row(2, [0.5, 3.0], 3))
    moved[3] = T0 + dt.timedelta(days=2)
    models = spark.createDataFrame([first, tuple(renumbered), tuple(moved)], REGIME_MODELS)
    drift = {(r.version, r.label): r for r in md.model_version_drift(models).collect()}
    assert all(drift[(2, label)].mean_shift == 0.0 for label in ("compression", "elevated", "stress"))
    assert drift[(3, "compression")].mean_shift == pytest.approx(0.5)
    assert drift[(3, "stress")].mean_shift == pytest.approx(1.0)
    assert (1, "compression") not in drift


def test_only_entities_with_new_days_are_decoded(spark):
    from tidewater.plans.scoring import entities_with_new_days
    mart = spark.createDataFrame([("A", D0), ("A", D0 + dt.timedelta(days=1)), ("B", D0), ("C", D0)],
                                 "entity string, date date")
    stored = spark.createDataFrame([prediction("A", 0, "stress"), prediction("B", 0, "stress")], PREDICTIONS)
    kept = sorted((r.entity, r.date.day) for r in mart.join(entities_with_new_days(mart, stored), "entity").collect())
    assert kept == [("A", 1), ("A", 2), ("C", 1)]
