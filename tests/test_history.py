"""Silver over time: as-of, incremental merge, snapshot diffs and type 2 history."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tierline.operators.refine import parse_records, refine
from tierline.plans import history as H
from tierline.plans.applications import load_bronze, load_silver
from tierline.sources.tables import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_as_of_latest_equals_silver(spark, sf0001):
    assert rows(H.silver_as_of_batch(spark, sf0001)) == rows(load_silver(spark, sf0001))


def test_as_of_before_first_is_empty(spark, sf0001):
    assert H.silver_as_of_batch(spark, sf0001, batch_id=-1).count() == 0


def test_incremental_merge_in_steps_equals_silver(spark, sf0001, tmp_store):
    store = TableStore(spark, tmp_store)
    bronze = load_bronze(spark, sf0001)
    batches = sorted(r.batch_id for r in bronze.select("batch_id").distinct().collect())
    # A first run stops after the early loads; a second run resumes.
    H.merge_batches(store, bronze.where(f"batch_id <= {batches[len(batches) // 2]}"),
                    batches_per_commit=7)
    assert H.applied_batch(store) == batches[len(batches) // 2]
    merged = H.merge_batches(store, bronze, batches_per_commit=11)
    assert rows(merged) == rows(refine(bronze))
    # Reapplying a load changes nothing.
    H.merge_into_state(store, parse_records(bronze.where(f"batch_id = {batches[0]}")))
    assert rows(H.read_silver_state(store)) == rows(refine(bronze))


def test_long_backlog_takes_few_rewrites(spark, sf001, tmp_store):
    store = TableStore(spark, tmp_store)
    bronze = load_bronze(spark, sf001).withColumn("batch_id", F.pmod(F.xxhash64("org", "email"), F.lit(60)))
    merged = H.merge_batches(store, bronze, batches_per_commit=1)
    assert rows(merged) == rows(refine(bronze))
    assert H.applied_batch(store) == 59
    # Silver about doubles with each commit, so all rewrites together are about twice its size.
    assert store.log.last()[0] <= 10


def test_snapshot_diff(spark, sf0001):
    bronze = load_bronze(spark, sf0001)
    batches = sorted(r.batch_id for r in bronze.select("batch_id").distinct().collect())
    b1, b2 = batches[len(batches) // 3], batches[-1]
    diff = {r.service_domain: r for r in
            H.gold_snapshot_diff(spark, sf0001, before_batch=b1, after_batch=b2).collect()}
    before = H.as_of(bronze, b1).groupBy("service_domain").count().collect()
    after = H.as_of(bronze, b2).groupBy("service_domain").count().collect()
    for r in before:
        assert diff[r.service_domain].total_before == r["count"]
    for r in after:
        assert diff[r.service_domain].total_after == r["count"]
    assert all(d.delta == d.total_after - d.total_before for d in diff.values())


def brute_history(parsed_rows):
    from tierline.operators.refine import RAW
    from tierline.schemas import KEY, RECORD_FIELDS
    tracked = ["service_domain", "usage_channel", "org_name", "state"]

    def asc_nulls_first(v):
        return (v is not None, v)

    def order(r):
        # Loads in time order; within a load the reverse of the survivor order.
        raw = tuple((r[RAW + f] is None, r[RAW + f]) for f in RECORD_FIELDS)
        return (r["_ingestion_timestamp"], asc_nulls_first(r["updated_on"]),
                asc_nulls_first(r["created_on"]), r["_ingestion_timestamp"],
                tuple((not null, Reverse(v)) for null, v in raw))

    per_key = defaultdict(list)
    for r in parsed_rows:
        per_key[tuple(r[k] for k in KEY)].append(r)
    out = set()
    for key, rs in per_key.items():
        rs.sort(key=order)
        starts, prev = [], object()
        for r in rs:
            attrs = tuple(r[t] for t in tracked)
            if attrs != prev:
                starts.append((attrs, r["_ingestion_timestamp"]))
            prev = attrs
        for i, (attrs, start) in enumerate(starts):
            end = starts[i + 1][1] if i + 1 < len(starts) else None
            out.add(key + attrs + (start, end, end is None))
    return out


class Reverse:
    """Sort key wrapper that inverts the order of its value."""

    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def test_change_history_matches_brute_force(spark, sf001, tmp_store):
    got = H.silver_change_history(spark, sf001, store_root=tmp_store)
    parsed = [r.asDict() for r in parse_records(load_bronze(spark, sf001)).collect()]
    want = brute_history(parsed)
    assert {tuple(r) for r in got.collect()} == want
    assert len(want) > len({w[:3] for w in want})


def test_change_history_incremental(spark, sf0001, tmp_store):
    bronze = load_bronze(spark, sf0001)
    store = TableStore(spark, tmp_store)
    loads = sorted(r._ingestion_timestamp for r in
                   bronze.select("_ingestion_timestamp").distinct().collect())
    middle = loads[len(loads) // 2]
    parsed = parse_records(bronze)
    H.merge_history(store, parsed.where(parsed._ingestion_timestamp <= middle))
    merged = H.merge_history(store, parsed.where(parsed._ingestion_timestamp > middle))
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in H.versions(parsed).collect()}
