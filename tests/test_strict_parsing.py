"""Malformed texts that a lenient reader would take (all made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.functions.json_text import parse_json_object
from tierline.functions.text import blank_text
from tierline.functions.timestamps import parse_iso_timestamp
from tierline.operators.frames import stringify_nested


def column(spark, texts, made):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", made(F.col("t")).alias("v"))
    return [r.v for r in sorted(rows.collect())]


def test_objects(spark):
    texts = ['{"a":"x"}', ' {"a":"x","a":"y"} ', "{'a':'x'}", '{"a":"x"} junk', '{"a":"x"},{"a":"y"}', '[{"a":"x"}]', '{"a":"x"', "",
             '{"a":"x"}] junk', '{"a":"x"}]', '{"a":"x"},"value":{}', '{"a":"x"}}',
             '{"a":"x"}],"value":[{"a":"y"}', '{"a":"x"}],"other":[{"a":"y"}', '{"a":"x"}]} junk', '{"a":"x"}],"b":[]} junk']
    assert column(spark, texts, lambda t: parse_json_object(t, "struct<a:string>")["a"]) == ["x", "y"] + [None] * 14


def test_line_feeds(spark):
    assert column(spark, ["2025-01-02", "2025-01-02\n"], lambda t: parse_iso_timestamp(t).isNotNull()) == [True, False]
    assert column(spark, [" ", "\n"], blank_text) == [True, False]


def test_null_fields_are_kept(spark):
    row = stringify_nested(spark.sql("select struct(1 as a, cast(null as int) as b) as s")).first()
    assert row.s == '{"a":1,"b":null}'
