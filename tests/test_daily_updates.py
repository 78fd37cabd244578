"""Daily updates of derived tables equal computing them from all observations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frames import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from test_flows import FIT, made_up_tables

from tidewater.operators import features as feat
from tidewater.operators import ingest as ing
from tidewater.plans import derived, loading, modeling, scoring
from tidewater.schemas import OBSERVATIONS, PREDICTIONS
from tidewater.sources.tables import Warehouse


@pytest.fixture
def warehouse(spark, scratch):
    made_up_tables(spark, os.path.join(scratch, "tables"), n_days=560, new_days=12)
    return Warehouse(spark, os.path.join(scratch, "wh"), inputs=os.path.join(scratch, "tables"))


def revise(wh, rows):
    loaded = dt.datetime(2027, 1, 1)
    wh.append("observations", wh.spark.createDataFrame([(*row, loaded) for row in rows], OBSERVATIONS))


def assert_up_to_date(wh):
    observations = wh.read("observations")
    assert_same_rows(spark_rows(derived.current_mart(wh)), spark_rows(feat.feature_mart(observations)), rel=1e-9)
    assert_same_rows(spark_rows(wh.read("cross_asset_features")),
                     spark_rows(feat.cross_asset_features(observations, calendar_row=True)), rel=1e-9)
    assert_same_rows(spark_rows(derived.high_water_marks(wh)), spark_rows(ing.high_water_marks(observations)))


def test_tables_follow_loads_revisions_and_backfills(spark, warehouse):
    assert_up_to_date(warehouse)
    quotes = warehouse.read("quotes")
    for day, part in enumerate([quotes.filter("quote_id % 60 < 25"), quotes]):
        loading.load_quotes(warehouse, part, f"run-{day}", f"2027-01-0{day + 1} 00:00:00")
        assert_up_to_date(warehouse)
    # Made-up revisions: a value, a withdrawn day, a day that had none, and an entity with little history.
    days = [r.date for r in warehouse.read("observations").filter("entity = 'ENT-A'").select("date").distinct().orderBy("date").collect()]
    revise(warehouse, [("ENT-A", days[400], "vix", "VIX.D", 99.0)])
    assert_up_to_date(warehouse)
    revise(warehouse, [("ENT-A", days[300], "hy_oas", "HY.D", None), ("ENT-B", days[-1], "ig_oas", "IG.D", 2.5)])
    assert_up_to_date(warehouse)
    revise(warehouse, [("ENT-A", dt.date(2023, 12, 29), "hy_oas", "HY.D", 3.0), ("ENT-C", days[5], "hy_oas", "HY.D", 3.0)])
    assert_up_to_date(warehouse)
    loading.backfill(warehouse, quotes, "vix", "2027-01-05 00:00:00")
    assert_up_to_date(warehouse)
    warehouse.compact("observations")
    assert_up_to_date(warehouse)


def test_an_update_reads_no_unchanged_history(spark, warehouse):
    derived.current_mart(warehouse)
    loading.load_quotes(warehouse, warehouse.read("quotes"), "run-1", "2027-01-01 00:00:00")
    derived.current_mart(warehouse)
    fresh = spark.read.parquet(*warehouse.segments("changed_features")[-1:])
    assert fresh.count() == 24 and len(warehouse.segments("feature_mart")) == 2


def test_scoring_goes_on_where_it_stopped(spark, warehouse):
    modeling.train(warehouse, "2027-01-01 00:00:00", **FIT)
    scoring.score_incremental(warehouse, "2027-01-01 00:00:00")
    quotes, n_rows = warehouse.read("quotes"), []

    def score(run_at):
        scored = scoring.score_incremental(warehouse, run_at)
        n_rows.append(warehouse.read("decoded_days", warehouse.spark.read.parquet(*warehouse.segments("decoded_days")).schema).count())
        whole = modeling.labelled_scores(modeling.decode(warehouse.read("feature_mart"), warehouse.read("regime_models")), run_at)
        days = scored.select("entity", "date")
        assert_same_rows(spark_rows(scored), spark_rows(whole.join(days, ["entity", "date"]).select(PREDICTIONS.fieldNames())), rel=1e-7)
        return scored.count()

    last = sorted(r.d for r in quotes.select(F.to_date("observed_at").alias("d")).distinct().collect())
    for i, day in enumerate((last[0], last[4], last[5])):
        loading.load_quotes(warehouse, quotes.filter(F.to_date("observed_at") <= F.lit(day)), f"run-{i}", f"2027-02-0{i + 1} 00:00:00")
        assert score(f"2027-02-0{i + 1} 00:00:00") == (2, 8, 2)[i]
    assert n_rows == [2, 8, 2]
    assert scoring.score_incremental(warehouse, "2027-02-09 00:00:00").count() == 0
    # A revised day in one entity's history: only that entity is decoded from its start.
    old = warehouse.read("feature_mart").filter("entity = 'ENT-A'").agg(F.min("date")).first()[0]
    revise(warehouse, [("ENT-A", old, "vix", "VIX.D", 90.0)])
    loading.load_quotes(warehouse, quotes, "run-9", "2027-03-01 00:00:00")
    assert score("2027-03-01 00:00:00") == 12
    assert n_rows[-1] == warehouse.read("feature_mart").filter("entity = 'ENT-A'").count() + 6
