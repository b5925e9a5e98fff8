"""Streaming jobs end with exactly the batch results, and restarts change nothing."""

from __future__ import annotations

import pytest

from tests.duckdb_compare import rows_of_spark
from tierline.plans import applications as A
from tierline.plans import audits, trips
from tierline.schemas import TRIP_COLUMNS
from tierline.streaming import jobs


def same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.fixture()
def fresh_checkpoints(spark, tmp_path):
    old = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ckpt"))
    yield
    spark.sparkContext.setCheckpointDir(old)


def test_fare_by_zip(spark, sf0001, fresh_checkpoints):
    same(jobs.streaming_fare_by_zip(spark, sf0001), trips.fare_by_pickup_zip(spark, sf0001))
    same(jobs.streaming_fare_by_zip(spark, sf0001), trips.fare_by_pickup_zip(spark, sf0001))


def test_hourly_trips(spark, sf0001, fresh_checkpoints):
    from pyspark.sql import functions as F
    got = jobs.streaming_hourly_trips(spark, sf0001)
    t = trips.load_trips(spark, sf0001)
    want = t.groupBy(F.window("tpep_pickup_datetime", "1 hour").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"))
    same(got, want)


def test_trip_dedup(spark, sf0001, fresh_checkpoints):
    got = jobs.streaming_trip_dedup(spark, sf0001)
    same(got, trips.trip_dedup(spark, sf0001).select(*TRIP_COLUMNS))
    same(jobs.streaming_trip_dedup(spark, sf0001), got)


def test_late_record_monitor(spark, sf0001, fresh_checkpoints):
    same(jobs.streaming_late_record_monitor(spark, sf0001), audits.late_record_report(spark, sf0001))


def test_silver_upsert(spark, sf0001, fresh_checkpoints):
    same(jobs.streaming_silver_upsert(spark, sf0001), A.load_silver(spark, sf0001))


def test_daily_trend(spark, sf0001, fresh_checkpoints):
    from tierline.plans.gold import daily_trend_rollup
    same(jobs.streaming_daily_trend(spark, sf0001), daily_trend_rollup(A.load_silver(spark, sf0001)))


def test_stream_picks_up_new_files(spark, tmp_path, fresh_checkpoints):
    # Two made-up trips land in two files; the second run adds only the new file.
    src = tmp_path / "in" / "trips.parquet"
    rows = [(None, None, 1.0, 10.0, 1, 2), (None, None, 2.0, 5.5, 1, 3)]
    schema = ("tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
              "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int")
    spark.createDataFrame(rows[:1], schema).coalesce(1).write.parquet(str(src))
    first = jobs.streaming_fare_by_zip(spark, str(tmp_path / "in")).collect()
    spark.createDataFrame(rows[1:], schema).coalesce(1).write.mode("append").parquet(str(src))
    second = jobs.streaming_fare_by_zip(spark, str(tmp_path / "in")).collect()
    assert [tuple(r) for r in first] == [(1, 10.0)]
    assert [tuple(r) for r in second] == [(1, 15.5)]


def test_daily_trend_over_many_micro_batches(spark, data_root, tmp_path, fresh_checkpoints):
    from pyspark.sql import functions as F

    from tierline.plans.gold import daily_trend_rollup
    from tierline.streaming.jobs import StreamJob, update_daily_trend
    # The odd table, re-cut into load-ordered files, arrives in several micro-batches.
    src = f"{data_root}/odd/application_records.parquet"
    bronze = spark.read.parquet(src)
    folder = tmp_path / "in" / "application_records.parquet"
    bronze.repartitionByRange(5, "batch_id").write.parquet(str(folder))
    got = jobs.streaming_daily_trend(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    same(got, daily_trend_rollup(A.load_silver(spark, f"{data_root}/odd")))
    # Replaying a micro-batch's rows changes nothing.
    job = StreamJob(spark, "daily_trend", str(tmp_path / "in"))
    update_daily_trend(job.store, bronze.where(F.col("batch_id") < 100), 1000)
    same(job.store.read("daily_trend"), got)


def test_silver_upsert_over_many_micro_batches(spark, data_root, tmp_path, fresh_checkpoints):
    # The odd table, cut into files in reverse load order, arrives in several micro-batches.
    bronze = spark.read.parquet(f"{data_root}/odd/application_records.parquet")
    folder = tmp_path / "in" / "application_records.parquet"
    bronze.repartitionByRange(4, bronze.batch_id.desc()).write.parquet(str(folder))
    got = jobs.streaming_silver_upsert(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    same(got, A.load_silver(spark, f"{data_root}/odd"))
