"""Reports over one stored silver, catalog tables, erased users, and silver from all feeds."""

from __future__ import annotations

import json
import pathlib

import pytest
from pyspark.sql import functions as F

from tests.duckdb_compare import rows_of_spark
from tierline.operators.refine import parse_records, refine
from tierline.plans import catalog, reports
from tierline.plans.erasure import LAYERS, erase_users, layer_sizes, user_erasure
from tierline.plans.feeds import FEEDS, gather_records, silver_from_feeds
from tierline.plans.gold import build_gold, stack_gold
from tierline.plans.gold_changes import GROUP
from tierline.schemas import GOLD_TABLES, KEY, RECORD_FIELDS, SILVER_COLUMNS
from tierline.sources.tables import SchemaChangeError, TableStore, read_input


def test_reports_share_one_silver(spark, data_root, tmp_store, monkeypatch):
    folder = f"{data_root}/odd"
    counts = {r.report_name: r.row_count for r in reports.silver_reports_refresh(spark, folder, tmp_store).collect()}
    store = TableStore(spark, tmp_store)
    for name, report in reports.REPORTS.items():
        own = rows_of_spark(report(spark, folder))
        assert rows_of_spark(store.read(name)) == own and counts[name] == len(own)
    before = store.read("silver").inputFiles()

    def broken(*_args, **_named):
        raise RuntimeError("made up")
    monkeypatch.setitem(reports.REPORTS, "top_organizations", broken)
    with pytest.raises(RuntimeError):
        reports.silver_reports_refresh(spark, folder, tmp_store)
    assert TableStore(spark, tmp_store).read("silver").inputFiles() == before


def test_catalog_tables(spark, data_root):
    folder = f"{data_root}/odd"
    bronze = read_input(spark, folder, "application_records")
    first = rows_of_spark(catalog.report_catalog_publish(spark, folder))
    assert rows_of_spark(catalog.report_catalog_publish(spark, folder)) == first
    silver = spark.table("silver.user_application_report")
    assert rows_of_spark(silver) == rows_of_spark(refine(bronze))
    for summary, df in build_gold(silver).items():
        assert rows_of_spark(spark.table(f"gold.{catalog.GOLD_NAMES[summary]}")) == rows_of_spark(df)
    described = {(t, c): (n, filled) for t, _, c, _, n, filled in first}
    emails = [r.email for r in bronze.select("email").collect()]
    assert described["bronze.user_application_report", "email"] == (len(emails), sum(e is not None for e in emails))
    with pytest.raises(SchemaChangeError):
        catalog.publish_catalog(bronze.withColumn("another", F.lit(1)))
    assert spark.table("bronze.user_application_report").count() == len(emails)


def clean(email):
    return None if email is None else email.strip().lower()


def test_erased_users_are_gone_from_all_files(spark, data_root, tmp_store):
    folder = f"{data_root}/odd"
    bronze = read_input(spark, folder, "application_records")
    chosen = [r.email for r in bronze.where("email is not null").groupBy("email").count().orderBy(
        F.desc("count"), "email").limit(3).collect()]
    asked = [f" {e.upper()}\t\n" for e in chosen] + ["nobody@made.example"]
    report = {r.table_name: r for r in user_erasure(spark, folder, asked, tmp_store).collect()}
    gone = {clean(e) for e in chosen}
    left = bronze.where(F.col("email").isNull() | ~F.col("email").isin(
        [r.email for r in bronze.select("email").distinct().collect() if clean(r.email) in gone]))
    store = TableStore(spark, tmp_store)
    assert rows_of_spark(store.read("bronze")) == rows_of_spark(left)
    assert rows_of_spark(store.read("silver")) == rows_of_spark(refine(left))
    gold = stack_gold({name: store.read(table) for name, (table, _, _) in GOLD_TABLES.items()})
    assert rows_of_spark(gold) == rows_of_spark(stack_gold(build_gold(refine(left)))) and set(GROUP) < set(gold.columns)
    assert report.keys() == set(LAYERS) and report["bronze"].rows_before == bronze.count()
    assert report["gold_state"].applications_after == refine(left).count()
    for layer in ("bronze", "silver"):
        for file in pathlib.Path(tmp_store, layer).rglob("*.parquet"):
            assert not {clean(r.email) for r in spark.read.parquet(str(file)).select("email").collect()} & gone
    sizes = rows_of_spark(layer_sizes(store))
    erase_users(store, asked)
    assert rows_of_spark(layer_sizes(store)) == sizes


def test_silver_from_all_feeds(spark, data_root, tmp_store):
    folder = f"{data_root}/odd"
    loads, responses = (read_input(spark, folder, name) for name in ("application_records", "api_responses"))
    # Exported files: made up from landed rows, some of them changed.
    when = F.col("_ingestion_timestamp").alias("modified_at")
    exported = loads.orderBy("batch_id", *RECORD_FIELDS).limit(60).select(
        F.pmod(F.xxhash64("created_on"), F.lit(5)).alias("file_id"), F.monotonically_increasing_id().cast("int").alias(
            "record_index"), *[F.coalesce(f, F.lit("")).alias(f) for f in RECORD_FIELDS], when)
    got = {tuple(r[k] for k in KEY): r for r in silver_from_feeds(
        TableStore(spark, tmp_store), loads, responses, exported).collect()}
    records = gather_records(loads, responses, exported)
    assert records.count() > loads.count() + exported.count()
    best = {}
    places = ["feed", "item", "record_index"]
    parsed = parse_records(records.withColumn("batch_id", F.struct(*places)))
    for r in parsed.collect():
        def latest(t):
            return (t is None, -t.timestamp() if t else 0)
        order = (*map(latest, (r.updated_on, r.created_on, r["_ingestion_timestamp"])),
                 *[(v is not None, v or 0) for v in r.batch_id],
                 *[(r["_raw_" + f] is not None, r["_raw_" + f] or "") for f in RECORD_FIELDS])
        key = tuple(r[k] for k in KEY)
        if key not in best or order < best[key][0]:
            best[key] = order, r
    assert got.keys() == best.keys()
    for key, (_, r) in best.items():
        assert got[key].source == FEEDS[r.batch_id.feed]
        assert [got[key][c] for c in SILVER_COLUMNS] == [r[c] for c in SILVER_COLUMNS]
    assert len({r.source for r in got.values()}) > 1


def test_equal_times_prefer_landed_loads(spark, tmp_store):
    # One made-up application from all three feeds at the same time.
    app = {"api_key_name": "k", "email": "e", "application_details": {"application_name": "n"}, "created_on": "2025-01-01"}
    text = {f: app.get(f) if f != "application_details" else json.dumps(app[f]) for f in RECORD_FIELDS}
    at = F.lit("2025-01-02").cast("timestamp")
    kind = ", ".join(f"{f} string" for f in RECORD_FIELDS)
    row = spark.createDataFrame([tuple(text.values())], kind)
    loads = row.withColumn("_ingestion_timestamp", at)
    answers = spark.createDataFrame([(i, 200, json.dumps([app])) for i in (2, 1)],
                                    "response_id long, http_status int, body string").withColumn("requested_at", at)
    files = row.select("*", F.lit(1).alias("file_id"), F.lit(0).alias("record_index"), at.alias("modified_at"))
    store = TableStore(spark, tmp_store)
    assert [r.source for r in silver_from_feeds(store, loads, answers, files).collect()] == ["application_records"]
    assert [r.source for r in silver_from_feeds(store, loads.limit(0), answers, files).collect()] == ["api_responses"]
