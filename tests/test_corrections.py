"""Corrections of past values, on small made-up tables and on the sample ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frames import assert_same_rows, duckdb_rows, spark_rows
from test_flows import made_up_tables

from tidewater.operators import features as feat
from tidewater.plans import corrections, derived
from tidewater.schemas import CORRECTIONS
from tidewater.sources.tables import Warehouse

PUBLISHED = dt.datetime(2026, 12, 28, 8)


@pytest.fixture
def warehouse(spark, scratch):
    made_up_tables(spark, os.path.join(scratch, "tables"))
    return Warehouse(spark, os.path.join(scratch, "wh"), inputs=os.path.join(scratch, "tables"))


def test_corrections_revise_withdraw_and_add_days_once(spark, warehouse):
    mart = spark_rows(derived.current_mart(warehouse).filter("entity = 'ENT-A'").orderBy("date"))
    days = list(mart["date"])
    later = PUBLISHED + dt.timedelta(hours=1)
    rows = [  # made up
        (1, "ENT-A", " HY_OAS", days[10], 9.0, PUBLISHED), (1, "ENT-A", " HY_OAS", days[10], 9.0, PUBLISHED),
        (2, "ENT-A", "hy_oas", days[20], float("nan"), PUBLISHED),
        (3, "ENT-A", "vix", days[30], None, PUBLISHED), (4, "ENT-A", "vix", days[30], 33.0, later),
        (5, "ENT-A", "cds_idx", days[0], 1.0, PUBLISHED), (6, "ENT-A", "vix", days[-1] + dt.timedelta(days=9), 1.0, PUBLISHED),
        (7, "ENT-Z", "vix", days[0], 1.0, PUBLISHED)]
    frame = spark.createDataFrame(rows, CORRECTIONS)
    moved = {r.date: r for r in corrections.load_corrections(warehouse, frame, "c1", "2027-01-01 00:00:00").collect()}
    assert moved[days[20]].change == "removed" and moved[days[20]].new_hy_oas is None
    assert moved[days[10]].change == "changed" and moved[days[10]].new_hy_oas == 9.0
    assert days[30] in moved and not any(d in moved for d in days[:10])
    added = warehouse.read("observations").filter("ingested_at > '2026-12-01'")
    assert sorted((r.series_name, r.series_id, r.value) for r in added.collect() if r.value is not None) == [("hy_oas", "HY.D", 9.0), ("vix", "VIX.D", 33.0)]
    assert added.count() == 4
    (run,) = warehouse.read("ingestion_runs").collect()
    assert (run.status, run.rows_inserted, run.min_date, run.max_date) == ("success", 4, days[10], days[30])
    # Repeated under its id it reports the same rows; another run finds nothing to do.
    assert {r.date for r in corrections.load_corrections(warehouse, frame, "c1", "2027-01-01 00:00:00").collect()} == set(moved)
    assert corrections.load_corrections(warehouse, frame, "c2", "2027-01-02 00:00:00").count() == 0
    assert warehouse.read("observations").filter("ingested_at > '2026-12-01'").count() == 4
    assert [r.rows_inserted for r in warehouse.read("ingestion_runs").orderBy("run_id").collect()] == [4, 0]


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_report_equals_comparing_whole_marts(spark, scratch, folder, request):
    wh = Warehouse(spark, scratch, inputs=request.getfixturevalue(folder))
    before = spark_rows(feat.feature_mart(wh.read("observations")))
    moved = corrections.apply_corrections(spark, "", wh, "c1", "2027-01-01 00:00:00")
    after = spark_rows(feat.feature_mart(wh.read("observations")))
    assert_same_rows(spark_rows(moved), duckdb_rows(corrections.MART_CHANGES_SQL, "", {"mart_before": before, "mart_after": after}), rel=1e-7)
