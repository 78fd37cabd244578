"""Repairs, per-entity loads and model reviews on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_flows import FIT, made_up_tables

from tidewater.functions import hmm
from tidewater.plans import flows, loading, model_review, modeling
from tidewater.schemas import ENTITIES, QUOTES
from tidewater.sources.tables import Warehouse


def stored(spark, scratch, **options) -> Warehouse:
    made_up_tables(spark, os.path.join(scratch, "tables"), **options)
    return Warehouse(spark, os.path.join(scratch, "wh"), inputs=os.path.join(scratch, "tables"))


def test_last_states_equal_every_sequence_tried():
    rng = np.random.default_rng(3)
    start, trans, log_b = np.array([0.7, 0.3]), np.array([[0.8, 0.2], [0.4, 0.6]]), rng.normal(size=(6, 2))
    states, probabilities = hmm.last_states(start, trans, log_b)
    for t in range(6):
        weight = {}
        for path in itertools.product(range(2), repeat=t + 1):
            steps = np.log(start[path[0]]) + sum(np.log(trans[a, b]) for a, b in zip(path, path[1:]))
            weight[path] = np.exp(steps + sum(log_b[i, s] for i, s in enumerate(path)))
        best = max(weight, key=weight.get)[-1]
        assert states[t] == best
        assert probabilities[t] == pytest.approx(sum(w for p, w in weight.items() if p[-1] == best) / sum(weight.values()))


def test_negative_spreads_are_quarantined_and_the_waiting_days_scored(spark, scratch):
    wh = stored(spark, scratch, negative_hy=True)
    flows.build_mart(wh)
    modeling.train(wh, "2025-01-01 00:00:00", **FIT)
    flows.refresh(wh, "blocked", "2025-02-01 00:00:00")
    assert wh.read("predictions").count() == 0
    rows = flows.repair_blocked_refresh(spark, "", wh, "repair", "2025-02-02 00:00:00")
    assert {r.entity for r in rows.collect()} == {"ENT-A", "ENT-B"}
    (bad,) = wh.read("quarantined").collect()
    assert (bad.entity, bad.series_name, bad.value) == ("ENT-A", "hy_oas", -0.5)
    assert wh.read("feature_mart").filter(F.col("date") == F.lit(bad.date)).filter("entity = 'ENT-A'").count() == 0
    assert wh.read("observations").filter("value = -0.5").count() == 1
    assert flows.repair_blocked_refresh(spark, "", wh, "again", "2025-02-03 00:00:00").count() == 0


def test_each_entity_has_its_own_run(spark, scratch):
    wh = stored(spark, scratch)
    seen = dt.datetime(2026, 1, 5, 9)
    # made-up quotes of a broken feed
    broken = spark.createDataFrame([(10_000, "ENT-C", "hy_oas", seen, -1.0, "feed_north", seen)], QUOTES)
    runs = {r.entity: r for r in loading.load_entities(wh, wh.read("quotes").union(broken), "r1", "2026-02-01 00:00:00").collect()}
    assert [(runs[e].status, runs[e].rows_inserted) for e in ("ENT-A", "ENT-B", "ENT-C")] == [
        ("success", 40), ("success", 40), ("failed", 0)]
    assert runs["ENT-C"].error_message == "hy_oas contains negative values — data integrity issue"
    assert wh.read("ingestion_runs").count() == 3


def test_readiness_names_what_is_missing(spark, scratch):
    wh = stored(spark, scratch)
    flows.build_mart(wh)
    modeling.train(wh, "2025-01-01 00:00:00", **FIT)
    models = wh.read("regime_models").withColumn("scaler_scale", F.when(
        F.col("entity") == "ENT-B", F.transform("scaler_scale", lambda x: F.lit(0.0))).otherwise(F.col("scaler_scale")))
    known = spark.createDataFrame([tuple("ENT-Z" if f.name == "entity" else None for f in ENTITIES)], ENTITIES)
    mart = wh.read("feature_mart")
    rows = model_review.readiness(known, wh.read("observations"), mart, models).collect()
    assert {r.entity: r.status for r in rows} == {"ENT-A": "ready", "ENT-B": "unusable model", "ENT-Z": "no history"}
    assert {r.entity for r in modeling.decode(mart, models).select("entity").distinct().collect()} == {"ENT-A"}


def test_retraining_accounts_for_every_entity(spark, scratch):
    made_up_tables(spark, os.path.join(scratch, "tables"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"), inputs=os.path.join(scratch, "tables"))
    observations = wh.read("observations")
    # Made up: ENT-C has the first 253 days of ENT-A, so one row of features, and ENT-D fewer.
    days = [r.date for r in observations.select("date").distinct().orderBy("date").collect()]
    for entity, n in (("ENT-C", 253), ("ENT-D", 100)):
        wh.append("observations", observations.filter("entity = 'ENT-A'").filter(F.col("date") < F.lit(days[n])).withColumn("entity", F.lit(entity)))
    wh.replace("entities", spark.createDataFrame([tuple("ENT-Z" if f.name == "entity" else None for f in ENTITIES)], ENTITIES))
    rows = {r.entity: r for r in model_review.retrain_outcomes(spark, "", wh, "2025-01-01 00:00:00", **FIT).collect()}
    assert {e: (r.n_mart_rows, r.status, r.version) for e, r in rows.items()} == {
        "ENT-A": (78, "registered", 1), "ENT-B": (78, "registered", 1), "ENT-C": (1, "not fitted", None),
        "ENT-D": (0, "no features", None), "ENT-Z": (0, "no features", None)}
    assert "1 rows" in rows["ENT-C"].reason and rows["ENT-A"].reason is rows["ENT-D"].reason is None
    wh.replace("observations", wh.read("observations").filter("entity = 'ENT-C'"))
    with pytest.raises(RuntimeError, match="no entity could be fitted"):
        modeling.train(wh, "2025-01-02 00:00:00", **FIT)
    assert wh.read("regime_models").count() == 2
