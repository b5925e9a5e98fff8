"""Table writes publish everything or nothing, and stopped jobs resume cleanly."""

import pytest
from pyspark.sql import functions as F

from tierline.cli import preview_trips
from tierline.operators.refine import parse_records, refine
from tierline.plans import gold, history
from tierline.schemas import TRIP_COLUMNS
from tierline.sources.tables import TableStore, read_input
from tierline.streaming.jobs import update_daily_trend


class Stopped(Exception):
    """Stands for a job that ends between two writes."""


def stop_at(monkeypatch, method, name):
    """Make the store fail when it writes table ``name``."""
    whole = getattr(TableStore, method)

    def write(self, df, table, *args, **kwargs):
        if table == name:
            raise Stopped(name)
        return whole(self, df, table, *args, **kwargs)
    monkeypatch.setattr(TableStore, method, write)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tables_change_together_or_not_at_all(spark, tmp_store):
    store = TableStore(spark, tmp_store)
    one, two = spark.range(1), spark.range(2)
    with store.together(load=1):
        store.write(one, "a")
        store.write(one, "b")
    with pytest.raises(Stopped), store.together(load=2):
        store.write(two, "a")
        assert store.read("a").count() == 2
        raise Stopped
    again = TableStore(spark, tmp_store)
    assert (again.row_count("a"), again.row_count("b"), again.mark("load")) == (1, 1, 1)
    assert not again.exists("c") and again.mark("other") is None


def test_append_parts_and_cleaning(spark, tmp_store):
    store = TableStore(spark, tmp_store)
    store.append(spark.range(2), "ids")
    store.append(spark.range(3), "ids")
    assert store.row_count("ids") == 5
    part = spark.createDataFrame([("x", 1), ("y", 2)], "part string, n int")
    store.replace_parts(part, "parts", "part")
    before = store.read("parts")
    store.replace_parts(part.where("part = 'y'").withColumn("n", F.lit(3)), "parts", "part")
    store.replace_parts(part.where("n > 5"), "parts", "part")
    store.drop_replaced()
    assert rows(before) == [("x", 1), ("y", 2)]
    store.drop_replaced()
    assert rows(store.read("parts")) == [("x", 1), ("y", 3)]
    store.replace_parts(part.where("n > 5"), "empty", "part")
    assert store.read("empty").columns == ["part", "n"] and store.row_count("empty") == 0


def test_failed_gold_summary_keeps_all_five(spark, sf0001, tmp_store, monkeypatch):
    store = TableStore(spark, tmp_store)
    silver = refine(read_input(spark, sf0001, "application_records"))
    before = rows(gold.stack_gold(gold.publish_gold(store, silver)))
    tables = {name: gold.GOLD_TABLES[name][0] for name in gold.ROLLUPS}
    with monkeypatch.context() as patched:
        stop_at(patched, "write", tables["organization"])
        with pytest.raises(Stopped):
            gold.publish_gold(store, silver.limit(5))
    assert rows(gold.stack_gold({name: store.read(table) for name, table in tables.items()})) == before


def test_history_resumes_without_repeating_a_load(spark, sf0001, tmp_store, monkeypatch):
    whole = rows(history.silver_change_history(spark, sf0001, tmp_store + "-whole"))
    with monkeypatch.context() as patched:
        patched.setattr("tierline.sources.commits.CommitLog.add",
                        lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            history.silver_change_history(spark, sf0001, tmp_store)
    assert rows(history.silver_change_history(spark, sf0001, tmp_store)) == whole
    assert rows(history.silver_change_history(spark, sf0001, tmp_store)) == whole


@pytest.mark.parametrize("method, table", [("replace_parts", "day_user_counts"), ("write", "daily_trend")])
def test_replayed_micro_batch_counts_once(spark, sf0001, tmp_store, monkeypatch, method, table):
    bronze = read_input(spark, sf0001, "application_records")
    middle = bronze.approxQuantile("batch_id", [0.5], 0)[0]
    first, second = bronze.where(F.col("batch_id") <= middle), bronze.where(F.col("batch_id") > middle)
    store = TableStore(spark, tmp_store)
    update_daily_trend(store, first, 0)
    with monkeypatch.context() as patched:
        stop_at(patched, method, table)
        with pytest.raises(Stopped):
            update_daily_trend(store, second, 1)
    store = TableStore(spark, tmp_store)
    update_daily_trend(store, second, 1)
    update_daily_trend(store, second, 1)
    expected = gold.daily_trend_rollup(refine(bronze))
    assert rows(store.read("daily_trend").select(*expected.columns)) == rows(expected)


def test_bucket_count_stays_with_the_table(spark, sf0001, tmp_store):
    parsed = parse_records(read_input(spark, sf0001, "application_records"))
    store = TableStore(spark, tmp_store)
    history.merge_into_state(store, parsed, buckets=4)
    once = rows(history.read_silver_state(store))
    history.merge_into_state(store, parsed, buckets=8)
    assert rows(history.read_silver_state(store)) == once


def test_preview_reads_the_session_catalog(spark, tmp_store):
    trip = spark.range(3).select(*[F.lit(None).cast("string").alias(c) for c in TRIP_COLUMNS])
    spark.sql("CREATE DATABASE IF NOT EXISTS preview_check")
    try:
        trip.write.option("path", tmp_store).mode("overwrite").saveAsTable("preview_check.trips")
        assert preview_trips(spark, "spark_catalog", "preview_check", 2).count() == 2
    finally:
        spark.sql("DROP DATABASE preview_check CASCADE")
