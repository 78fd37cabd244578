"""Late values, failed runs and retraining without rescoring, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from test_flows import FIT, made_up_tables

from tidewater.plans import flows, loading
from tidewater.schemas import OBSERVATIONS, QUOTES
from tidewater.sources.tables import Warehouse


@pytest.fixture
def warehouse(spark, scratch):
    made_up_tables(spark, os.path.join(scratch, "tables"))
    return Warehouse(spark, os.path.join(scratch, "wh"), inputs=os.path.join(scratch, "tables"))


def test_late_values_fill_only_days_without_one(spark, warehouse):
    day, other, loaded = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.datetime(2024, 7, 1)
    # A made-up revision withdraws one day's value; quotes for that day and for a filled one arrive late.
    warehouse.append("observations", spark.createDataFrame([("ENT-A", day, "vix", "VIX.D", None, loaded)], OBSERVATIONS))
    late = spark.createDataFrame([(i, "ENT-A", "vix", dt.datetime.combine(d, dt.time(9)), 20.0, "feed_north", loaded)
                                  for i, d in enumerate([day, other])], QUOTES)
    rows = loading.load_quotes(warehouse, late, "late-1", "2025-03-01 00:00:00", loading.ing.missed_rows).appended.collect()
    assert [(r.date, r.value) for r in rows] == [(day, 20.0)]
    again = loading.load_quotes(warehouse, late, "late-2", "2025-03-02 00:00:00", loading.ing.missed_rows)
    assert again.appended.count() == 0


def test_a_run_that_raises_leaves_a_failed_audit_row(spark, warehouse):
    broken = warehouse.read("quotes").withColumn("value", F.raise_error(F.lit("feed is broken")).cast("double"))
    with pytest.raises(Exception, match="feed is broken"):
        loading.load_quotes(warehouse, broken, "run-1", "2025-02-01 00:00:00")
    (run,) = warehouse.read("ingestion_runs").collect()
    assert (run.run_id, run.status, run.rows_inserted) == ("run-1", "failed", 0) and run.error_message
    assert loading.load_quotes(warehouse, warehouse.read("quotes"), "run-1", "2025-02-01 00:00:00").appended.count() == 80


def test_retraining_can_keep_stored_predictions(spark, warehouse):
    flows.retrain(warehouse, "2025-01-01 00:00:00", **FIT)
    before = sorted(map(tuple, warehouse.read("predictions").collect()), key=str)
    loading.load_quotes(warehouse, warehouse.read("quotes"), "run-1", "2025-02-01 00:00:00")
    flows.build_mart(warehouse)
    new = flows.retrain_keep_history(spark, "", warehouse, "2025-02-02 00:00:00", **FIT).collect()
    assert len(new) == 16 and {r.model_version for r in new} == {2}
    kept = warehouse.read("predictions").filter("scored_at < '2025-02-02'")
    assert sorted(map(tuple, kept.collect()), key=str) == before


def test_unreadable_quotes_leave_a_failed_row_for_each_entity(spark, warehouse):
    broken = warehouse.read("quotes").withColumn("value", F.raise_error(F.lit("feed is broken")).cast("double"))
    with pytest.raises(Exception, match="feed is broken"):
        loading.load_entities(warehouse, broken, "run-1", "2025-02-01 00:00:00")
    runs = warehouse.read("ingestion_runs").orderBy("run_id").collect()
    assert [(r.run_id, r.status, r.rows_inserted) for r in runs] == [("run-1/ENT-A", "failed", 0), ("run-1/ENT-B", "failed", 0)]
    unnamed = broken.withColumn("entity", F.raise_error(F.lit("no entities either")).cast("string"))
    with pytest.raises(Exception):
        loading.load_entities(warehouse, unnamed, "run-2", "2025-02-01 00:00:00")
    assert warehouse.read("ingestion_runs").filter("run_id = 'run-2' and error_message is not null").count() == 1
    assert loading.load_entities(warehouse, warehouse.read("quotes"), "run-1", "2025-02-01 00:00:00").count() == 2
