"""The streams give the same rows however files fall into micro-batches and runs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from test_flows import made_up_tables
from tidewater.plans.common import warehouse_for
from tidewater.schemas import QUOTES
from tidewater.sources.tables import Warehouse, read_table
from tidewater.streaming.ingest_stream import stream_ingest, streamed_rows
from tidewater.streaming.regime_stream import stream_regime_changes


def load(wh, files, checkpoint, **options):
    stream_ingest(wh, files, checkpoint, **options)
    return streamed_rows(wh)


@pytest.mark.parametrize("table, time_col, run", [
    ("quotes", "ingested_at", load), ("predictions", "scored_at", stream_regime_changes)])
def test_cut_of_files_does_not_matter(spark, sf001, scratch, table, time_col, run):
    rows = read_table(spark, sf001, table)
    rows.repartition(4, F.rand(1)).write.parquet(f"{scratch}/mixed/a")
    whole = warehouse_for(spark, sf001)
    expected = spark_rows(run(whole, f"{scratch}/mixed/*", f"{scratch}/c1", close_last_day=True))
    assert len(expected) > 0

    single = spark_rows(run(warehouse_for(spark, sf001), f"{scratch}/mixed/*", f"{scratch}/c2", files_per_batch=1,
                            close_last_day=True))
    assert_same_rows(single, expected)

    # the first run ends in the middle of a day
    days = [r[0] for r in rows.select(F.to_date(time_col)).distinct().orderBy(F.to_date(time_col)).collect()]
    middle = days[len(days) // 2]
    early = (F.to_date(time_col) < F.lit(middle)) | ((F.to_date(time_col) == F.lit(middle)) & (F.hash("entity", "date" if table == "predictions" else "quote_id") % 2 == 0))
    rows.filter(early).write.parquet(f"{scratch}/halves/{uuid.uuid4().hex}")
    wh = warehouse_for(spark, sf001)
    run(wh, f"{scratch}/halves/*", f"{scratch}/c3")
    rows.filter(~early).write.parquet(f"{scratch}/halves/{uuid.uuid4().hex}")
    assert_same_rows(spark_rows(run(wh, f"{scratch}/halves/*", f"{scratch}/c3", close_last_day=True)), expected)

    # a lost checkpoint reads all files again and adds nothing
    assert_same_rows(spark_rows(run(whole, f"{scratch}/mixed/*", f"{scratch}/c4", close_last_day=True)), expected)
    if table == "quotes":
        runs = whole.read("ingestion_runs").filter("run_id like 'stream-%'")
        assert runs.count() == runs.select("run_id").distinct().count() == len(days)


def test_late_deliveries_are_loaded_as_runs_of_their_own(spark, scratch):
    """Quotes made up for the test: a file arrives after its day was closed, with a gap, a repeat and a new day."""
    made_up_tables(spark, f"{scratch}/tables")
    wh = Warehouse(spark, f"{scratch}/wh", inputs=f"{scratch}/tables")

    def deliver(*quotes):
        rows = [(100 * day + value, "ENT-NEW", "vix", dt.datetime(2024, 7, day, 9), float(value), "feed_north", dt.datetime(2024, 7, arrived, 20))
                for day, value, arrived in quotes]
        spark.createDataFrame(rows, QUOTES).write.parquet(f"{scratch}/files/{uuid.uuid4().hex}")

    def run(checkpoint="c1"):
        return sorted((r.date.day, r.value) for r in load(wh, f"{scratch}/files/*", f"{scratch}/{checkpoint}", close_last_day=True).collect())

    deliver((1, 10, 1), (3, 30, 3))
    assert run() == [(1, 10), (3, 30)]
    deliver((2, 20, 2), (3, 31, 3), (4, 40, 3))
    want = [(1, 10), (2, 20), (3, 30), (4, 40)]
    assert run() == want == run("c2")
    late = wh.read("ingestion_runs").filter("run_id like 'stream-late-%'").collect()
    assert [(r.run_id, r.rows_inserted, r.status) for r in late] == [("stream-late-1", 2, "success")]


def test_work_that_stopped_goes_on_with_the_same_rows(spark, sf001, scratch, monkeypatch):
    read_table(spark, sf001, "predictions").write.parquet(f"{scratch}/files/a")
    expected = spark_rows(stream_regime_changes(warehouse_for(spark, sf001), f"{scratch}/files/*", f"{scratch}/c1", close_last_day=True))
    wh = warehouse_for(spark, sf001)
    replace = Warehouse.replace

    def stop(self, name, *args, **options):
        if name == "alert_state":
            raise RuntimeError("stopped")
        return replace(self, name, *args, **options)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(Warehouse, "replace", stop)
        stream_regime_changes(wh, f"{scratch}/files/*", f"{scratch}/c2", close_last_day=True)
    assert_same_rows(spark_rows(stream_regime_changes(wh, f"{scratch}/files/*", f"{scratch}/c2", close_last_day=True)), expected)
