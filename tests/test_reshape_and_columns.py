"""Reshaping operators and column functions on small frames built here (values are made up)."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.functions import columns as fx
from tidewater.operators import quality as q
from tidewater.operators import reshape as rs


def one(df):
    return [tuple(r) for r in df.collect()]


def test_date_spine_excludes_the_end(spark):
    days = [r[0] for r in rs.date_spine(spark, "day", "2024-01-30", "2024-02-02").orderBy("date_day").collect()]
    assert [d.day for d in days] == [30, 31, 1]
    months = rs.date_spine(spark, "month", "2024-01-01", "2024-04-01").count()
    assert months == 3


def test_generate_series_counts_from_one(spark):
    assert [r[0] for r in rs.generate_series(spark, 4).orderBy("generated_number").collect()] == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        rs.generate_series(spark, 0)


def test_pivot_fills_absent_cells_with_zero_and_keeps_odd_values(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("L", "it's")], "size string, color string")
    out = {r["size"]: r.asDict() for r in rs.pivot(df, ["size"], "color", ["red", "blue", "it's"]).collect()}
    assert out["S"]["red"] == 1 and out["S"]["blue"] == 1 and out["S"]["it's"] == 0
    assert out["L"]["it's"] == 1 and out["M"]["blue"] == 0
    slug = rs.pivot(df, ["size"], "color", ["it's"], quote_identifiers=False, prefix="n ")
    assert "n_its" in slug.columns


def test_unpivot_keeps_nulls_and_casts(spark):
    df = spark.createDataFrame([(1, True, None), (2, False, "x")], "id int, is_updated boolean, segment string")
    rows = sorted(one(rs.unpivot(df, "string", exclude=["id"])))
    assert rows == [(1, "is_updated", "true"), (1, "segment", None), (2, "is_updated", "false"), (2, "segment", "x")]


def test_union_relations_fills_missing_columns_and_keeps_the_first_type(spark):
    a = spark.createDataFrame([(1, "ann", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "blue", 8)], "id int, favorite_color string, FAVORITE_NUMBER int")
    out = rs.union_relations([("a", a), ("b", b)])
    assert out.columns == ["id", "name", "favorite_number", "favorite_color", "source_relation"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert sorted(one(out)) == [(1, "ann", "7", None, "a"), (2, None, "8", "blue", "b")]


def test_matching_names_like_patterns():
    names = ["observations", "predictions", "conversations", "OBS_2024", "ingestion_runs"]
    assert rs.matching_names(names, "%tions", "conv%") == ["observations", "predictions"]
    assert rs.matching_names(names, "obs%") == ["OBS_2024", "observations"]


def test_star_nullcheck_and_deduplicate(spark):
    df = spark.createDataFrame([(1, "e", "", " "), (1, "f", "x", "")], "user_id int, event string, a string, b string")
    assert rs.star(df, exclude=["A", "b"], prefix="p_", suffix="_s").columns == ["p_user_id_s", "p_event_s"]
    cleaned = sorted(one(rs.nullcheck_table(df)), key=str)
    assert cleaned == [(1, "e", None, " "), (1, "f", "x", None)]
    versions = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (2, "c", 2)], "user_id int, event string, version int")
    kept = sorted(one(rs.deduplicate(versions, ["user_id"], [F.col("version").desc()])))
    assert kept == [(1, "b", 3), (2, "c", 2)]


def test_column_values_ranks_by_count_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",)], "v string")
    assert one(rs.column_values(df, "v", max_records=2)) == [(1, "a", 2), (2, "b", 2)]


def test_equality_with_precision_and_sides(spark):
    a = spark.createDataFrame([("x", 1.00001), ("y", 2.0)], "id string, f double")
    b = spark.createDataFrame([("x", 1.00002), ("z", 3.0)], "id string, f double")
    assert q.equality(a, b, precision=4).count() == 2
    assert sorted(r.which_diff for r in q.equality(a, b, precision=8).collect()) == [
        "a_minus_b", "a_minus_b", "b_minus_a", "b_minus_a"]
    with pytest.raises(ValueError):
        q.equality(a, b, compare_columns=["id"], exclude_columns=["f"])


def test_cardinality_equality_sides(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    b = spark.createDataFrame([(2,), (1,), (1,), (3,)], "v int")
    assert one(q.cardinality_equality(a, "v", b, "v")) == [("b", 3, 1)]


URLS = [
    # a plain substring match: "uid=7" is found before "id=51"
    ("https://ir.example.com/reports/annual?lang=en&uid=7&id=51#top", "ir.example.com", "reports/annual", "7"),
    ("example.com", "example.com", "example.com", None),
    # the path keeps the app scheme, so it starts after the scheme's first slash
    ("android-app://com.example/path/x?id=", "com.example", "/com.example/path/x", None),
    ("HTTPS://Upper.example/a", "HTTPS:", "/Upper.example/a", None),
    ("www.example.com/about/us?ref=feed", "www.example.com", "about/us", None),
    ("example.com?uid=3&x=1", "example.com", "", "3"),
    ("http://example.com/p#frag", "example.com", "p#frag", None),
]


@pytest.mark.parametrize("url,host,path,param", URLS)
def test_url_parts(spark, url, host, path, param):
    df = spark.createDataFrame([(url,)], "u string")
    got = df.select(fx.url_host("u"), fx.url_path("u"), fx.url_parameter("u", "id")).first()
    assert tuple(got) == (host, path, param)


def test_url_parts_keep_null(spark):
    df = spark.createDataFrame([(None,)], "u string")
    assert tuple(df.select(fx.url_host("u"), fx.url_path("u"), fx.url_parameter("u", "id")).first()) == (
        None, None, None)


def test_surrogate_key_text(spark):
    df = spark.createDataFrame([("E1", None, dt.date(2024, 3, 5), 0.0001), ("E2", "vix", None, 13.0)],
                               "entity string, series string, date date, value double")
    key = fx.surrogate_key([("entity", "string"), ("series", "string"), ("date", "date"), ("value", "double")])
    keys = [r[0] for r in df.select(key).collect()]
    assert keys == [hashlib.md5(b"E1--2024-03-05-0.0001").hexdigest(), hashlib.md5(b"E2-vix--13.0").hexdigest()]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.520008, 13.404954)], "a double, b double, c double, d double")
    km = df.select(fx.haversine_distance("a", "b", "c", "d", unit="km")).first()[0]
    assert km == pytest.approx(879, abs=5)


def test_bucket_edges_and_safe_arithmetic(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (19.99,), (20.0,), (None,)], "v double")
    assert [r[0] for r in df.select(fx.equal_width_bucket("v", 0.0, 20.0, 20)).collect()] == [0, 1, 2, 20, 21, None]
    nums = spark.createDataFrame([(None, None, None), (1.0, None, 0.0)], "a double, b double, c double")
    out = nums.select(fx.safe_add("a", "b", "c"), fx.safe_subtract("a", "b", "c"), fx.safe_divide("a", "c")).collect()
    assert [tuple(r) for r in out] == [(0.0, 0.0, None), (1.0, 1.0, None)]


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (1.0004999,), (None,)], "v double")
    assert [r[0] for r in df.select(fx.round_half_away("v", 2)).collect()] == [0.13, -0.13, 2.5, 1.0, None]
