"""Invariants of refinement and the summaries, and generated timestamp texts."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tests.duckdb_compare import rows_of_spark
from tierline.functions.timestamps import parse_iso_timestamp
from tierline.operators.refine import refine
from tierline.plans import gold
from tierline.schemas import KEY


def test_silver_invariants(spark, data_root):
    bronze = spark.read.parquet(f"{data_root}/odd/application_records.parquet")
    silver = refine(bronze).cache()
    n = silver.count()
    assert silver.select(*KEY).distinct().count() == n <= bronze.count()
    for rollup in (gold.service_domain_rollup, gold.state_rollup, gold.organization_rollup,
                   gold.usage_channel_rollup):
        assert rollup(silver).agg(F.sum("total_applications")).first()[0] == n
    dated = silver.where("created_on IS NOT NULL").count()
    assert gold.daily_trend_rollup(silver).agg(F.sum("total_applications")).first()[0] == dated
    # Input order and partitioning do not change the result.
    shuffled = bronze.repartition(7).orderBy(F.rand(seed=3))
    assert rows_of_spark(refine(shuffled)) == rows_of_spark(silver)
    silver.unpersist()


parts = st.tuples(
    st.integers(1, 9999), st.integers(0, 14), st.integers(0, 33),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.sampled_from(["", ".5", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+05:30", "-0800", "+01", "+5:30", "z"]),
    st.sampled_from([" ", "T", "t", "_"]),
    st.sampled_from(["full", "date", "minutes", "padded"]),
)


def render(p) -> str:
    year, month, day, hour, minute, second, frac, zone, sep, shape = p
    date = f"{year:04d}-{month:02d}-{day:02d}"
    if shape == "date":
        return date
    if shape == "minutes":
        return f"{date}{sep}{hour:02d}:{minute:02d}{zone}"
    text = f"{date}{sep}{hour:02d}:{minute:02d}:{second:02d}{frac}{zone}"
    return f" {text}" if shape == "padded" else text


@settings(max_examples=25, deadline=None)
@given(st.lists(parts, min_size=20, max_size=40))
def test_generated_timestamp_texts(spark, batch):
    texts = [render(p) for p in batch]
    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select("t", parse_iso_timestamp(F.col("t")).alias("p")).collect()
    for r in rows:
        want = brute.iso_utc(r.t)
        if want is not None and not dt.datetime(1, 1, 1) < want < dt.datetime(9999, 12, 31):
            continue
        assert r.p == want, r.t


# Made-up organization documents with every kind of value in every field.
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**12),
    st.text(alphabet="abc XYZ 09-ऀक", max_size=8),
    st.sampled_from([1.5, 0.25, -3.75, 100.5]))
values = st.one_of(scalars, st.lists(scalars, max_size=3),
                   st.dictionaries(st.sampled_from(["x", "y"]), scalars, max_size=2))
FIELDS = ["org_type", "org_name", "pincode", "state", "is_startup", "gst", "Org_Name", "extra"]
documents = st.one_of(
    st.dictionaries(st.sampled_from(FIELDS), values, max_size=6).map(json.dumps),
    st.lists(st.dictionaries(st.sampled_from(FIELDS), scalars, max_size=2), max_size=2)
    .map(json.dumps),
    st.sampled_from(["", "N/A", "null", '"text"', '{"org_name": "cut', "42"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(documents, min_size=10, max_size=30))
def test_generated_org_documents(spark, docs):
    from tierline.functions.json_text import parse_json_object
    from tierline.schemas import ORG_FLAGS, ORG_SCHEMA
    rows = spark.createDataFrame([(d,) for d in docs], "d string") \
        .select("d", parse_json_object(F.col("d"), ORG_SCHEMA).alias("o")).collect()
    for r in rows:
        doc = brute.json_object(r.d)
        for field in ("org_type", "org_name", "pincode", "state", "gst", "is_startup"):
            got = None if r.o is None else r.o[field]
            if field in ORG_FLAGS:
                want = doc.get(field) if doc is not None else None
                assert got == (want if isinstance(want, bool) else None), (r.d, field)
            else:
                want = brute.text_field(doc, field)
                if isinstance(got, str) and isinstance(want, str) and want.startswith(("[", "{")):
                    assert json.loads(got) == json.loads(want), (r.d, field)
                else:
                    assert got == want, (r.d, field)
