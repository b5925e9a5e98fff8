"""Refinement on hand-made bronze rows covering the cleaning and survivor rules.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tierline.functions.text import normalize_key_part
from tierline.functions.timestamps import parse_iso_timestamp
from tierline.operators.refine import refine
from tierline.plans import gold
from tierline.schemas import BRONZE_COLUMNS

LOAD = dt.datetime(2024, 3, 6, 5, 30)


def org(name, state):
    return json.dumps({"org_name": name, "state": state})


def app(name, domain, channel):
    return json.dumps({"application_name": name, "service_domain": domain,
                       "usage_channel": channel})


EDGE_ROWS = [
    ("k1", "a@x.test", org("Acme", "Goa"), app("Chat", "Health", "Web"),
     "2024-03-01 10:00:00", "2024-03-01"),
    (" k1 ", " a@x.test", org(" Acme ", "Goa"), app("Chat ", "Education", "Web"),
     "2024-03-01 10:00:00", "2024-03-05"),
    ("k1", "A@x.test", org("Acme", "Goa "), app("Chat", "Health", "Web"),
     "2024-03-02T01:00:00+05:30", None),
    ("k2", "b@x.test", org("Beta", "Kerala"), "[" + app("Voice", "Health", "API") + "]",
     "2024-03-02", "2024-03-04"),
    ("k2", "b@x.test", org("Beta", "Kerala"), None, "2024-03-03", "2024-03-03"),
    ("k3", None, "not json", app("Docs", "Health", "Mobile"), None, None),
    ("k4", "c@x.test\t", org("  ", "Kerala"), app("Docs", "Health", "Mobile"),
     "Fri, 01 Mar 2024 10:00:00 GMT", None),
    ("k4", "c@x.test", org("Acme", "Goa"), app("Docs", "Education", "Mobile"),
     "2024-03-02 23:59:59", None),
]


@pytest.fixture(scope="module")
def edge_silver(spark):
    rows = [r + (None, None, None, 1, LOAD) for r in EDGE_ROWS]
    bronze = spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'batch_id' else 'timestamp' if c == '_ingestion_timestamp' else 'string'}"
        for c in BRONZE_COLUMNS))
    return refine(bronze).cache()


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_survivors(edge_silver):
    keys = {(r.api_key_name, r.email, r.application_name) for r in edge_silver.collect()}
    assert keys == {("k1", "a@x.test", "Chat"), ("k1", "A@x.test", "Chat"), ("k2", "b@x.test", None),
                    ("k3", None, "Docs"), ("k4", "c@x.test\t", "Docs"), ("k4", "c@x.test", "Docs")}
    winner = edge_silver.where("email = 'a@x.test'").first()
    assert winner.service_domain == "Education" and winner.org_name == "Acme"


def test_service_domain(edge_silver):
    assert as_set(gold.service_domain_rollup(edge_silver)) == {
        ("Health", 3, 2, 2), ("Education", 2, 2, 1), (None, 1, 1, 1)}


def test_state(edge_silver):
    assert as_set(gold.state_rollup(edge_silver)) == {
        ("Goa", 2, 2, 1), ("Kerala", 2, 2, 2), ("Goa ", 1, 1, 1), (None, 1, 0, 0)}


def test_organization(edge_silver):
    assert as_set(gold.organization_rollup(edge_silver)) == {
        ("Acme", 3, 3, 2), ("", 1, 1, 1), ("Beta", 1, 1, 0), (None, 1, 0, 1)}


def test_usage_channel(edge_silver):
    assert as_set(gold.usage_channel_rollup(edge_silver)) == {
        ("Mobile", 3, 2), ("Web", 2, 2), (None, 1, 1)}


def test_daily_trend_utc_and_kolkata(edge_silver):
    assert as_set(gold.daily_trend_rollup(edge_silver)) == {
        ("2024-03-01", 2, 2), ("2024-03-02", 2, 2)}
    # Text without an offset is UTC; 2024-03-02 23:59:59 UTC is 03-03 in India.
    assert as_set(gold.daily_trend_rollup(edge_silver, zone="Asia/Kolkata")) == {
        ("2024-03-01", 1, 1), ("2024-03-02", 2, 2), ("2024-03-03", 1, 1)}


def test_daily_trend_ignores_session_zone(spark, edge_silver):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert as_set(gold.daily_trend_rollup(edge_silver)) == {
            ("2024-03-01", 2, 2), ("2024-03-02", 2, 2)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text,expected", [
    ("2025-03-02", dt.datetime(2025, 3, 2)),
    ("2025-03-02 10:22:11", dt.datetime(2025, 3, 2, 10, 22, 11)),
    ("2025-03-02T01:00:00+05:30", dt.datetime(2025, 3, 1, 19, 30)),
    ("2025-03-02T01:00:00.123Z", dt.datetime(2025, 3, 2, 1, 0, 0, 123000)),
    ("2025", None), ("1741083731", None), ("04/03/2025", None),
    ("Tue, 04 Mar 2025 10:22:11 GMT", None), ("", None), ("2025-13-01", None),
    ("2025-03-02 10:22", None), (None, None),
])
def test_iso_timestamps(spark, text, expected):
    from pyspark.sql import functions as F
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_iso_timestamp(F.col("t")).alias("p")).first()
    assert row.p == expected


def test_json_documents(spark):
    from pyspark.sql import functions as F

    from tierline.functions.json_text import parse_json_object
    from tierline.schemas import ORG_SCHEMA
    texts = ['{"pincode": 560001, "is_startup": "true", "org_name": "X"}',
             '[{"org_name": "X"}]', '{"Org_Name": "X"}', "N/A", "", None,
             '{"org_name": {"a": [1, 2]}, "is_startup": true}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_json_object(F.col("t"), ORG_SCHEMA).alias("o")).collect()
    got = {r.t: r.o for r in rows}
    first = got[texts[0]]
    assert (first.pincode, first.is_startup, first.org_name) == ("560001", None, "X")
    for bad in texts[1:6]:
        assert got[bad] is None or all(v is None for v in got[bad])
    nested = got[texts[6]]
    assert json.loads(nested.org_name) == {"a": [1, 2]} and nested.is_startup is True


def test_key_normalisation(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([("  Ab\t",), (None,), (" x ",)], "t string") \
        .select(normalize_key_part(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == ["ab", None, "x"]
