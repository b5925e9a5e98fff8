"""Gold kept current from changes equals gold rebuilt from all of silver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.duckdb_compare import rows_of_spark
from tierline.operators.refine import refine
from tierline.plans import gold
from tierline.plans.gold_changes import gold_publish_incremental
from tierline.schemas import KEY, SILVER_COLUMNS
from tierline.sources.tables import TableStore, read_input
from tierline.streaming.gold import read_gold, streaming_gold_publish, update_gold


def whole_gold(silver):
    return {tuple(r)[:2]: tuple(r)[2:] for r in gold.stack_gold(gold.build_gold(silver)).collect()}


def groups_of(row):
    day = [("daily_trend", row.created_on.strftime("%Y-%m-%d"))] if row.created_on else []
    return [("service_domain", row.service_domain), ("state", row.state), ("organization", row.org_name),
            ("usage_channel", row.usage_channel), *day]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_groups_and_stored_gold(spark, data_root, tmp_path, tmp_store, folder):
    bronze = read_input(spark, f"{data_root}/{folder}", "application_records")
    loads = [r.batch_id for r in bronze.select("batch_id").distinct().orderBy("batch_id").collect()]
    for i, last in enumerate(loads[-2:]):
        # Two loads arrive one after the other; only the first finds no gold.
        part = bronze.where(F.col("batch_id") <= last)
        path = str(tmp_path / str(i))
        part.write.parquet(f"{path}/application_records.parquet")
        got = {tuple(r)[:2]: tuple(r)[2:] for r in gold_publish_incremental(spark, path, tmp_store).collect()}
        after, before = refine(part), refine(part.where(F.col("batch_id") < last))
        states = [{tuple(r[k] for k in KEY): r for r in df.select(*SILVER_COLUMNS).collect()} for df in (before, after)]
        changed = {g for key in states[1] if states[0].get(key) != states[1][key]
                   for state in states if key in state for g in groups_of(state[key])}
        want = whole_gold(after)
        third = ("service_domain", "state", "organization")
        assert got == {g: want.get(g, (0, 0, 0 if g[0] in third else None)) for g in changed}
        stored = {tuple(r)[:2]: tuple(r)[2:] for r in read_gold(TableStore(spark, tmp_store)).collect()}
        assert stored == want


def test_first_load(spark, data_root, tmp_path, tmp_store):
    bronze = read_input(spark, f"{data_root}/odd", "application_records")
    first = bronze.where(F.col("batch_id") == bronze.agg(F.min("batch_id")).first()[0])
    first.write.parquet(str(tmp_path / "application_records.parquet"))
    got = gold_publish_incremental(spark, str(tmp_path), tmp_store)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == whole_gold(refine(first))


def test_stream_in_any_order_and_repeated(spark, data_root, tmp_path):
    bronze = read_input(spark, f"{data_root}/odd", "application_records")
    bronze.repartitionByRange(3, bronze.batch_id.desc()).write.parquet(str(tmp_path / "in/application_records.parquet"))
    old = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    want = gold.stack_gold(gold.build_gold(refine(bronze)))
    for _ in range(2):
        got = streaming_gold_publish(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        assert rows_of_spark(got) == rows_of_spark(want)
    spark.sparkContext.setCheckpointDir(old)


def test_groups_left_without_rows_disappear(spark, tmp_store):
    # A made-up application moves to another domain and day.
    def load(domain, day, batch):
        return spark.createDataFrame([(
            "default", "a@b.example", None, f'{{"application_name":"x","service_domain":"{domain}"}}', day, day, None, None,
            None, batch)], "api_key_name string, email string, org string, application_details string, created_on string, "
            "updated_on string, hackathon_details string, parikshan_application string, plugin_details string, "
            "batch_id long").withColumn("_ingestion_timestamp", F.lit(day).cast("timestamp"))
    store = TableStore(spark, tmp_store)
    first, second = load("Health", "2025-01-01", 1), load("Law", "2025-02-01", 2)
    for number, batch in enumerate([first, second, second]):
        update_gold(store, batch, number)
    update_gold(store, first, 1)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in read_gold(store).collect()}
    assert found == whole_gold(refine(second)) and ("service_domain", "Law") in found
