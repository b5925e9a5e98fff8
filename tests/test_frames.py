"""Generic DataFrame operators on small made-up frames."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tierline.operators import frames


def test_stringify_nested(spark):
    df = spark.createDataFrame(
        [(1, {"a": 1, "b": [1, 2]}, ["x", None], "plain"), (2, None, None, None)],
        "id int, s struct<a:int,b:array<int>>, arr array<string>, t string")
    rows = {r.id: r for r in frames.stringify_nested(df).collect()}
    assert json.loads(rows[1].s) == {"a": 1, "b": [1, 2]} and json.loads(rows[1].arr) == ["x", None]
    assert rows[1].t == "plain" and rows[2].s is None and rows[2].arr is None


def test_flatten_struct_replaces_columns(spark):
    df = spark.createDataFrame([(1, "old", ("new", "x"))], "id int, a string, s struct<a:string,b:string>")
    out = frames.flatten_struct(df, "s")
    assert out.columns == ["id", "a", "b"] and tuple(out.first()) == (1, "new", "x")


def test_stamp_ingestion(spark):
    at = dt.datetime(2025, 1, 2, 5, 30)
    assert frames.stamp_ingestion(spark.range(3), at).select("_ingestion_timestamp") \
        .distinct().collect()[0][0] == at
    assert frames.stamp_ingestion(spark.range(50).repartition(5)) \
        .select("_ingestion_timestamp").distinct().count() == 1


def test_drop_nulls_and_dedup(spark):
    df = spark.createDataFrame([(1, None, 3), (1, None, 5), (2, "b", None)], "k int, m string, v int")
    assert frames.drop_nulls(df, ["m"]).count() == 1
    assert frames.dedup(df, ["k", "m"]).count() == 2
    first = frames.dedup(df, ["k", "m"], order_by=[F.col("v").desc()]).where("k = 1").first()
    assert first.v == 5


def test_sum_by_and_preview(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (2, None)], "z int, f double")
    assert {tuple(r) for r in frames.sum_by(df, "z", "f", "t").collect()} == {(1, 2.0), (2, None)}
    assert [r.z for r in frames.preview(df, 2, [F.col("z").desc(), F.col("f")]).collect()] == [2, 1]


def test_require_rows(spark):
    with pytest.raises(ValueError):
        frames.require_rows(spark.range(0), "responses")
    assert frames.require_rows(spark.range(1)).count() == 1


def test_with_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 2, 23, 0),)], "t timestamp")
    assert frames.with_day(df, "t", "d").first().d == "2024-03-02"
    assert frames.with_day(df, "t", "d", zone="Asia/Kolkata").first().d == "2024-03-03"
