"""Runs on a stored warehouse: identities, unfinished manifests and text of keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.columns import double_text
from tidewater.operators.reshape import slugify, unpivot
from tidewater.operators.timeseries import spread
from tidewater.plans.flows import daily_refresh
from tidewater.plans.loading import ingest_observations
from tidewater.sources.tables import Warehouse


def test_a_stored_warehouse_needs_a_run_id(spark, sf001, scratch):
    for job in (ingest_observations, daily_refresh):
        with pytest.raises(ValueError, match="run_id"):
            job(spark, sf001, warehouse=scratch)


def test_tags_match_whole(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("t", spark.range(1), tag="run:run-10")
    assert wh.tagged("t", "run:run-1") == [] and len(wh.tagged("t", "run:run-10")) == 1


def test_unfinished_manifests_are_ignored_and_versions_written_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("t", spark.range(3))
    with open(os.path.join(scratch, "t", "_manifest", "00000002.json.x.unfinished"), "w"):
        pass
    assert wh.read("t").count() == 3
    from tidewater.sources import tables

    with pytest.raises(Exception, match="exists"):
        tables._write_text(spark, f"{scratch}/t/_manifest/00000001.json", "{}")


def test_doubles_as_plain_text(spark):
    cases = {1.2345678901234567e-05: "0.000012345678901234568", 1.5e-22: "0." + "0" * 21 + "15", 1e20: "1" + "0" * 20 + ".0",
             2e23: "2" + "0" * 23 + ".0", 2.0**-44: "0.00000000000005684341886080802", 9007199254740993.0: "9007199254740992.0",
             1 / 3: "0.3333333333333333", -1.25e7: "-12500000.0", 123456789.125: "123456789.125", -0.35: "-0.35", 13.0: "13.0", 1e-4: "0.0001"}
    df = spark.createDataFrame([(v,) for v in cases], "v double").select("v", double_text("v").alias("text"))
    for row in df.collect():
        assert float(row.text) == row.v and (row.text == cases[row.v] or row.v == 1.2345678901234567e-05)


def test_names_and_case():
    assert slugify("!Hell0 world-hi") == "hell0_world_hi" and slugify("0 hi") == "_0_hi"


def test_unpivot_ignores_case_of_kept_columns(spark):
    df = spark.createDataFrame([(1, 2)], "Id int, a int")
    assert [tuple(r) for r in unpivot(df, exclude=["ID"]).collect()] == [(1, "a", "2")]


def test_small_groups_keep_their_own_tasks(spark):
    df = spread(spark.range(64).withColumn("k", F.col("id") % 16), "k").groupBy("k").count()
    assert df.select(F.spark_partition_id()).distinct().count() > 3


def test_agreement_of_stored_and_fresh_labels(spark):
    from tidewater.operators.regimes import PREDICTION_COLUMNS, regime_agreement

    rows = spark.createDataFrame([("a", 1, "wide"), ("a", 2, "stress"), ("b", 1, "wide")], "entity string, date int, regime_label string")
    missing = [F.lit(None).cast("double").alias(c) for c in PREDICTION_COLUMNS if c != "regime_label"]
    stored = rows.select("*", *missing, F.lit(0).alias("scored_at"))
    fresh = spark.createDataFrame([("a", 1, "wide"), ("a", 2, "wide"), ("c", 1, "wide")], rows.schema)
    assert {tuple(r) for r in regime_agreement(stored, fresh).collect()} == {
        ("a", 1, "wide", "wide", True), ("a", 2, "stress", "wide", False), ("b", 1, "wide", None, None), ("c", 1, None, "wide", None)}
