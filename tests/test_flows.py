"""The warehouse and the end-to-end flows on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions import hmm
from tidewater.plans import flows, modeling
from tidewater.schemas import INGESTION_RUNS, OBSERVATIONS, PREDICTIONS, QUOTES, REGIME_MODELS, SERIES_CATALOG
from tidewater.sources.tables import Warehouse, list_names

SERIES_IDS = {"hy_oas": "HY.D", "ig_oas": "IG.D", "ted_spread": "TED.D", "yield_curve": "YC.D", "vix": "VIX.D"}


def business_days(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def made_up_tables(spark, folder, n_days=330, new_days=8, negative_hy=False):
    """Two entities with persistent calm and stressed stretches (values are made up)."""
    rng = np.random.default_rng(0)
    days = business_days(dt.date(2024, 1, 1), n_days + new_days)
    stored, fresh = days[:n_days], days[n_days:]
    obs_rows, quote_rows, qid = [], [], 0
    for e, entity in enumerate(["ENT-A", "ENT-B"]):
        level = np.where((np.arange(len(days)) // 60) % 2 == 0, 3.0, 7.0) + e
        for i, d in enumerate(days):
            values = {"hy_oas": level[i] + rng.normal(0, 0.2), "ig_oas": level[i] / 3 + rng.normal(0, 0.05),
                      "ted_spread": 0.3 + rng.normal(0, 0.01), "yield_curve": rng.normal(0.2, 0.3),
                      "vix": 12 + 3 * level[i] + rng.normal(0, 1.0)}
            if negative_hy and entity == "ENT-A" and i == 100:
                values["hy_oas"] = -0.5
            for s, v in values.items():
                if d in stored:
                    obs_rows.append((entity, d, s, SERIES_IDS[s], float(v), dt.datetime(2024, 6, 1)))
                else:
                    seen = dt.datetime.combine(d, dt.time(15, 0))
                    quote_rows.append((qid, entity, s, seen, float(v), "feed_north", seen + dt.timedelta(hours=1)))
                    qid += 1
    catalog = [(s, sid, s, "percent", dt.date(2005, 1, 1), None, "daily", True) for s, sid in SERIES_IDS.items()]
    frames = {"series_catalog": (catalog, SERIES_CATALOG), "observations": (obs_rows, OBSERVATIONS),
              "quotes": (quote_rows, QUOTES), "regime_models": ([], REGIME_MODELS),
              "predictions": ([], PREDICTIONS), "ingestion_runs": ([], INGESTION_RUNS)}
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return stored[-1]


FIT = dict(n_restarts=2, final_restarts=3, max_iter=40)


def test_warehouse_appends_replaces_and_never_deletes(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    schema = df.schema
    wh.append("t", df)
    wh.append("t", spark.createDataFrame([(3, "c")], schema))
    assert sorted(r.k for r in wh.read("t", schema).collect()) == [1, 2, 3]
    wh.replace_keys("t", spark.createDataFrame([(2,)], "k int"), ["k"], spark.createDataFrame([(2, "B")], schema))
    assert sorted((r.k, r.v) for r in wh.read("t", schema).collect()) == [(1, "a"), (2, "B"), (3, "c")]
    wh.replace("t", spark.createDataFrame([(9, "z")], schema))
    assert [r.k for r in wh.read("t", schema).collect()] == [9]
    segments = [n for n in list_names(spark, os.path.join(scratch, "wh", "t")) if n.startswith("segment-")]
    assert len(segments) == 5  # two appends, replacement rows and keys, one replace: all still on disk
    assert len(list_names(spark, os.path.join(scratch, "wh", "t", "_manifest"))) == 4


def test_compaction_keeps_rows_and_run_tags(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    schema = spark.createDataFrame([], "k int, v string").schema
    for i in range(4):
        wh.append("t", spark.createDataFrame([(i, str(i))], schema), tag=f"run:{i}")
    before = sorted(tuple(r) for r in wh.read("t", schema).collect())
    after = sorted(tuple(r) for r in wh.compact("t", schema).collect())
    assert after == before and len(after) == 4
    assert {f"run:{i}" for i in range(4)} <= wh.tags("t")
    assert len(wh.segments("t")) == 1


def test_retrain_then_daily_refresh_scores_new_days(spark, scratch):
    tables = os.path.join(scratch, "tables")
    last_stored = made_up_tables(spark, tables)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), inputs=tables)
    flows.retrain(wh, "2025-01-01 00:00:00", **FIT)
    models = wh.read("regime_models").collect()
    assert sorted((m.entity, m.version) for m in models) == [("ENT-A", 1), ("ENT-B", 1)]
    assert all(m.n_components in (2, 3) for m in models)
    scored = wh.read("predictions")
    assert scored.agg(F.max("date")).first()[0] == last_stored
    probs = scored.select((F.coalesce("prob_compression", F.lit(0.0)) + F.coalesce("prob_elevated", F.lit(0.0))
                           + F.coalesce("prob_stress", F.lit(0.0))).alias("p")).collect()
    assert all(abs(r.p - 1) < 1e-9 for r in probs)

    # laws of a training run: the reported log-likelihood is that of the registered
    # parameters, rows are stochastic and the chosen state count has the lowest score
    fits = {r.entity: r for r in wh.read("model_fits").collect()}
    again = {r.entity: r.loglik for r in modeling.loglik(wh.read("feature_mart"), wh.read("regime_models")).collect()}
    for entity, fit in fits.items():
        assert again[entity] == pytest.approx(fit.loglik, abs=1e-6)
        assert all(abs(sum(row) - 1) < 1e-9 for row in fit.transition) and abs(sum(fit.start_prob) - 1) < 1e-9
        scores = {2: fit.bic_2, 3: fit.bic_3}
        assert fit.n_components == min(scores, key=lambda k: (round(scores[k], 2), k))

    # both selection scores agree with the kernel's formulas, and the stored one picks
    # the registered state count
    candidates = wh.read("model_candidates")
    scores = modeling.selection_scores(candidates.filter(F.col("best_seed") < FIT["n_restarts"])).collect()
    for r in scores:
        assert r.bic_stored == pytest.approx(hmm.bic(r.loglik, r.n_components, r.n_obs, 6, "stored"), rel=1e-12)
        assert r.bic_standard == pytest.approx(hmm.bic(r.loglik, r.n_components, r.n_obs, 6, "standard"), rel=1e-12)
        if r.chosen_by_stored:
            assert r.n_components == fits[r.entity].n_components

    flows.refresh(wh, "run-1", "2025-02-01 00:00:00")
    after = wh.read("predictions")
    assert after.agg(F.max("date")).first()[0] > last_stored
    assert after.groupBy("entity", "date").count().filter("count > 1").count() == 0
    runs = wh.read("ingestion_runs").collect()
    assert [(r.run_id, r.status) for r in runs] == [("run-1", "success")] and runs[0].rows_inserted == 80

    n_before = after.count()
    flows.refresh(wh, "run-2", "2025-02-02 00:00:00")
    assert wh.read("predictions").count() == n_before
    assert {r.run_id: r.rows_inserted for r in wh.read("ingestion_runs").collect()} == {"run-1": 80, "run-2": 0}


def test_an_error_check_blocks_scoring(spark, scratch):
    tables = os.path.join(scratch, "tables")
    made_up_tables(spark, tables, negative_hy=True)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), inputs=tables)
    flows.refresh(wh, "run-1", "2025-02-01 00:00:00")
    report = {r.check_name: r for r in wh.read("feature_quality_report").collect()}
    assert report["staged_non_negative_hy_oas"].failures == 1 and report["staged_non_negative_hy_oas"].blocking
    assert wh.read("predictions").count() == 0
