"""Staging jobs against their SQL, and features against pandas on the staged series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from frames import assert_same_rows, duckdb_rows, spark_rows

from tidewater.operators import timeseries as ts
from tidewater.plans import features as jobs

CASES = [
    (jobs.latest_revision, jobs.LATEST_REVISION_SQL),
    (jobs.stage_series, jobs.STAGE_SERIES_SQL),
    (jobs.forward_fill, jobs.FORWARD_FILL_SQL),
    (jobs.calendar_gaps, jobs.CALENDAR_GAPS_SQL),
]
FROM_FEATURES = [
    (jobs.fit_scaler, jobs.FIT_SCALER_SQL),
    (jobs.feature_correlations, jobs.FEATURE_CORRELATIONS_SQL),
    (jobs.feature_quality_report, jobs.FEATURE_QUALITY_REPORT_SQL),
]
SPREAD_COLUMNS = ["entity", "date", "hy_oas", "ig_oas", "hy_ig_spread_ratio", "hy_oas_mom_21d", "hy_oas_mom_63d",
                  "hy_oas_zscore_252d", "ig_oas_zscore_252d", "hy_oas_vol_21d", "hy_oas_vol_63d", "hy_oas_avg_63d", "hy_oas_avg_252d"]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root), rel=1e-7, abs_tol=1e-9)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def features(spark, request):
    """The table folder and the stored features as pandas frames."""
    root = request.getfixturevalue(request.param)
    return root, {"spread_features": spark_rows(jobs.spread_features(spark, root)),
                  "feature_mart": spark_rows(jobs.build_feature_mart(spark, root))}


@pytest.mark.parametrize("job,sql", FROM_FEATURES, ids=[c[0].__name__ for c in FROM_FEATURES])
def test_reports_on_features_match_sql(spark, features, job, sql):
    root, tables = features
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root, tables), rel=1e-7, abs_tol=1e-9)


def by_pandas(staged: pd.DataFrame) -> pd.DataFrame:
    """Every feature, one entity after another."""
    parts = []
    for entity, rows in staged.groupby("entity"):
        wide = rows.pivot(index="date", columns="series_name", values="value").sort_index()
        wide = wide.reindex(columns=["hy_oas", "ig_oas", "vix", "yield_curve", "ted_spread"]).dropna(subset="hy_oas").astype(float)
        out = wide.assign(entity=entity)
        out["hy_ig_spread_ratio"] = (wide.hy_oas / wide.ig_oas).where(wide.ig_oas > 0)
        for name, days in (("hy_oas", 21), ("hy_oas", 63), ("vix", 21), ("yield_curve", 21)):
            out[f"{name}_mom_{days}d"] = wide[name] - wide[name].shift(days)
        for days in (21, 63):
            out[f"hy_oas_vol_{days}d"] = wide.hy_oas.diff().rolling(days, min_periods=2).std()
        for days in (63, 252):
            out[f"hy_oas_avg_{days}d"] = wide.hy_oas.rolling(days, min_periods=1).mean()
        for name in ("hy_oas", "ig_oas", "vix"):
            year = wide[name].rolling(252, min_periods=1)
            out[f"{name}_zscore_252d"] = (wide[name] - year.mean()) / year.std().where(lambda s: s > 0)
        out["stress_composite"] = (out.hy_oas_zscore_252d + out.vix_zscore_252d) / 2
        parts.append(out.reset_index())
    return pd.concat(parts, ignore_index=True)


def test_features_equal_pandas(spark, sf001):
    want = by_pandas(spark_rows(jobs.stage_series(spark, sf001)))
    assert_same_rows(spark_rows(jobs.spread_features(spark, sf001))[SPREAD_COLUMNS], want[SPREAD_COLUMNS], rel=1e-6, abs_tol=1e-8)
    cross = spark_rows(jobs.cross_asset_features(spark, sf001))
    assert_same_rows(cross, want[list(cross.columns)], rel=1e-6, abs_tol=1e-8)


def test_rolling_stats_equal_pandas_on_hard_values(spark):
    """Missing values, long runs of one value, a value far off, and calendars shorter and longer than the window."""
    rng = np.random.default_rng(3)
    rows = []
    for key, n in enumerate((1, 6, 7, 8, 60)):
        values = np.where(rng.random(n) < 0.2, np.nan, rng.normal(5.0, 0.1, n))
        values[8:20], values[25:40], values[45:46] = 0.1, np.nan, 1e12
        rows += [(key, day, None if np.isnan(v) else float(v)) for day, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, date int, v double")
    stats = ts.rolling_stats(df, ["v"], ["k"], 7)
    got = stats.select("*", ts.zscore("v").alias("z")).toPandas().sort_values(["k", "date"], ignore_index=True)
    for _, part in got.groupby("k"):
        for i, row in enumerate(part.itertuples()):
            window = part.v.iloc[max(0, i - 6): i + 1].dropna()
            flat = window.nunique() < 2
            assert row.v_mean == pytest.approx(window.mean(), rel=1e-12, nan_ok=True)
            assert row.v_deviation == (0.0 if flat else pytest.approx(window.std(), rel=1e-9)) or len(window) < 2
            want = np.nan if flat or np.isnan(row.v) else (row.v - window.mean()) / window.std()
            assert row.z == pytest.approx(want, rel=1e-9, nan_ok=True)


def test_yearly_windows_are_not_summed_anew_for_each_day(spark, sf001):
    executed = jobs.cross_asset_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "RowFrame, -62" in executed and "RowFrame, -251, currentrow" not in executed
