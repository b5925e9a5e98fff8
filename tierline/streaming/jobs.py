"""Structured Streaming jobs over the bronze records, API responses and trips.

Inputs are read as file streams of the parquet tables (new files in a table
folder are new data). Every job checkpoints its progress in the session's
shared checkpoint folder and writes its output idempotently per micro-batch,
so a restart resumes from the checkpoint with nothing lost or doubled:

* running aggregates keep their state in the state store and replace the
  stored result table after each micro-batch (complete mode), or upsert the
  changed groups (update mode);
* appended outputs go to a partition named after the micro-batch id, which
  a replayed micro-batch overwrites rather than duplicates;
* silver upserts merge each micro-batch into the bucketed silver state;
* the daily trend commits silver, counts and trend with the micro-batch id
  and skips a micro-batch that it has committed before.

A job's checkpoint and tables belong together: delete both or neither.

``trigger_once=True`` (the default) processes everything available and
stops, which is how a scheduled run or a test drives the stream; pass False
to keep the query running.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.operators.frames import stamp_ingestion, with_day
from tierline.operators.refine import parse_records
from tierline.plans.audits import lateness_by_batch
from tierline.plans.history import (STATE_TABLE, key_bucket, merge_into_state, read_silver_state,
                                    state_buckets)
from tierline.plans.trips import fare_totals
from tierline.schemas import KEY, TRIP_COLUMNS
from tierline.session import checkpoint_dir
from tierline.sources.responses import classify_responses, response_records
from tierline.sources.tables import TableStore, input_path


class StreamJob:
    """Where one streaming job keeps its checkpoint and output tables."""

    def __init__(self, spark: SparkSession, label: str, data_dir: str,
                 root: str | None = None):
        source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        base = (root or f"{checkpoint_dir(spark).rstrip('/')}/streams").rstrip("/")
        self.spark = spark
        self.checkpoint = f"{base}/{label}/{source}/_checkpoint"
        self.store = TableStore(spark, f"{base}/{label}/{source}/tables")


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream input table ``name`` of ``data_dir`` (a parquet folder, or a
    single parquet file picked out of ``data_dir`` by name)."""
    path = input_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    remote = "://" in path and not path.startswith("file:")
    if remote or os.path.isdir(local):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_job(writer, job: StreamJob, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", job.checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _replace_table(store: TableStore, name: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        store.write(batch, name)
        store.drop_replaced()
    return write


def _write_epoch(store: TableStore, name: str, batch: DataFrame, batch_id: int) -> None:
    store.replace_parts(batch.withColumn("epoch", F.lit(batch_id).cast("bigint")), name, "epoch")


def _read_epochs(store: TableStore, name: str) -> DataFrame:
    return store.read(name).drop("epoch")


# --------------------------------------------------------------------------
# trips


def streaming_fare_by_zip(spark: SparkSession, data_dir: str, trigger_once: bool = True) -> DataFrame:
    """Running total fare per pickup zone; the stored table is replaced with
    the full result after each micro-batch."""
    job = StreamJob(spark, "fare_by_zip", data_dir)
    totals = fare_totals(read_stream(spark, data_dir, "trips"))
    run_job(totals.writeStream.outputMode("complete")
         .foreachBatch(_replace_table(job.store, "fare_by_zip")), job, trigger_once)
    return job.store.read("fare_by_zip")


def streaming_hourly_trips(spark: SparkSession, data_dir: str, trigger_once: bool = True) -> DataFrame:
    """Trips and fares per one-hour pickup window by event time; the changed
    windows of each micro-batch are upserted into the stored table.

    The state holds one small row per hour ever seen (under 9,000 a year),
    so it is never evicted and any late row -- 20 days late or a clock-reset
    pickup years back -- still counts.
    """
    job = StreamJob(spark, "hourly_trips", data_dir)
    trips = read_stream(spark, data_dir, "trips")
    hourly = trips.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare")) \
        .select(F.col("w.start").alias("window_start"), "trips", "total_fare")
    store = job.store

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        if store.exists("hourly_trips"):
            kept = store.read("hourly_trips").join(batch.select("window_start"), "window_start",
                                                   "left_anti")
            batch = kept.unionByName(batch)
        store.write(batch, "hourly_trips")
        store.drop_replaced()

    run_job(hourly.writeStream.outputMode("update").foreachBatch(upsert), job, trigger_once)
    return store.read("hourly_trips")


def streaming_trip_dedup(spark: SparkSession, data_dir: str, trigger_once: bool = True) -> DataFrame:
    """Pass each distinct trip (all six columns, nulls equal) once; rows seen
    before are kept in the state store and dropped.

    Every distinct trip stays in the state, so a repeat is caught however late
    it comes. The state spreads over all executors, on disk with RocksDB.
    """
    job = StreamJob(spark, "trip_dedup", data_dir)
    trips = read_stream(spark, data_dir, "trips").select(*TRIP_COLUMNS)
    distinct = trips.dropDuplicates(TRIP_COLUMNS)
    store = job.store
    run_job(distinct.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: _write_epoch(store, "distinct_trips", batch, batch_id)),
        job, trigger_once)
    return _read_epochs(store, "distinct_trips")


# --------------------------------------------------------------------------
# application records


def streaming_late_record_monitor(spark: SparkSession, data_dir: str, trigger_once: bool = True,
                                  threshold_days: float = 7) -> DataFrame:
    """Per load batch: rows, rows landed more than ``threshold_days`` after
    creation, and the greatest lateness in hours, kept current."""
    job = StreamJob(spark, f"late_records_{threshold_days:g}_days", data_dir)
    report = lateness_by_batch(read_stream(spark, data_dir, "application_records"),
                               threshold_days)
    run_job(report.writeStream.outputMode("complete")
         .foreachBatch(_replace_table(job.store, "late_records")), job, trigger_once)
    return job.store.read("late_records")


def streaming_silver_upsert(spark: SparkSession, data_dir: str, trigger_once: bool = True,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep silver current: each micro-batch of bronze rows is cleaned and
    merged by key with the survivor rule (arrival order does not matter)."""
    job = StreamJob(spark, "silver_upsert", data_dir)
    store = job.store
    bronze = read_stream(spark, data_dir, "application_records", max_files_per_trigger)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into_state(store, parse_records(batch))
        store.drop_replaced()

    run_job(bronze.writeStream.foreachBatch(merge), job, trigger_once)
    return read_silver_state(store)


def _same_key(left: DataFrame, right: DataFrame):
    cond = None
    for k in KEY:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def _dated_survivors(store: TableStore, keys: DataFrame, buckets: list[int]) -> DataFrame:
    """(application_date, email) of the stored silver rows of ``keys``; only
    the key buckets listed are read."""
    if not store.exists(STATE_TABLE):
        return store.spark.createDataFrame([], "application_date string, email string")
    state = store.read(STATE_TABLE).where(F.col("key_bucket").isin(buckets))
    rows = state.join(keys, _same_key(state, keys), "left_semi") \
        .where(F.col("created_on").isNotNull())
    return with_day(rows, "created_on", "application_date").select("application_date", "email")


def update_daily_trend(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of bronze rows into silver and adjust the trend.

    All tables change in one commit, which also records ``batch_id``; a
    micro-batch already committed is skipped.

    Only the days of keys whose survivor changed are touched: the old and new
    survivors of the batch's keys give +1/-1 counts per (day, email), which
    are added to a count table (partitioned by month, rewriting only the
    affected months; zero counts stay as markers so a day that empties is
    rewritten too), and the trend rows of those days are recomputed.
    """
    applied = store.mark("micro_batch")
    if applied is not None and batch_id <= applied:
        return
    with store.together(micro_batch=batch_id):
        _adjust_daily_trend(store, batch)
    store.drop_replaced()


def _adjust_daily_trend(store: TableStore, batch: DataFrame) -> None:
    parsed = parse_records(batch)
    # The batch's keys are reused several times; their lineage is one short
    # step from the micro-batch, so a cache is enough.
    keys = parsed.select(*KEY).distinct() \
        .withColumn("key_bucket", key_bucket(state_buckets(store))).cache()
    buckets = [r["key_bucket"] for r in keys.select("key_bucket").distinct().collect()]
    # This keeps reading the rows as they were before the merge.
    before = _dated_survivors(store, keys, buckets)
    merge_into_state(store, parsed)
    after = _dated_survivors(store, keys, buckets)
    delta = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1))) \
        .groupBy("application_date", "email").agg(F.sum("n").alias("n")) \
        .where("n <> 0").cache()
    days = [r["application_date"] for r in delta.select("application_date").distinct().collect()]
    if not days:
        keys.unpersist()
        delta.unpersist()
        return
    # The count table is partitioned by month ('yyyy-MM'), one file per month:
    # a micro-batch rewrites only the months of the days it affects.
    months = sorted({d[:7] for d in days})
    counts = delta.withColumn("month", F.substring("application_date", 1, 7))
    if store.exists("day_user_counts"):
        counts = store.read("day_user_counts").where(F.col("month").isin(months)).unionByName(counts)
    counts = counts.groupBy("month", "application_date", "email").agg(F.sum("n").alias("n"))
    store.replace_parts(counts.hint("rebalance", F.col("month")), "day_user_counts", "month")
    counts = store.read("day_user_counts").where(
        F.col("month").isin(months) & F.col("application_date").isin(days))
    fresh = counts.groupBy("application_date").agg(
        F.sum("n").cast("bigint").alias("total_applications"),
        F.count_if((F.col("n") > 0) & F.col("email").isNotNull()).alias("unique_users")) \
        .where("total_applications > 0")
    trend = fresh
    if store.exists("daily_trend"):
        kept = store.read("daily_trend").where(~F.col("application_date").isin(days))
        trend = kept.unionByName(fresh)
    store.write(trend, "daily_trend")
    keys.unpersist()
    delta.unpersist()


def streaming_daily_trend(spark: SparkSession, data_dir: str, trigger_once: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily application trend kept current from the bronze stream.

    Records are merged into silver by key, so a later version moves a key to
    its new day and a repeated record is not counted twice; each micro-batch
    updates only the days it affects (see ``update_daily_trend``).
    """
    job = StreamJob(spark, "daily_trend", data_dir)
    store = job.store
    bronze = read_stream(spark, data_dir, "application_records", max_files_per_trigger)
    run_job(bronze.writeStream.foreachBatch(
        lambda batch, batch_id: update_daily_trend(store, batch, batch_id)), job, trigger_once)
    return store.read("daily_trend")


def streaming_bronze_ingest(spark: SparkSession, data_dir: str, trigger_once: bool = True) -> DataFrame:
    """Land API responses as they arrive: usable responses' records are
    appended to bronze (stamped with the micro-batch's processing time) and
    refused responses go to a side table with their reason."""
    job = StreamJob(spark, "bronze_ingest", data_dir)
    store = job.store

    def land(batch: DataFrame, batch_id: int) -> None:
        records = stamp_ingestion(response_records(batch))
        refused = classify_responses(batch).where(~F.col("accepted"))
        with store.together():
            _write_epoch(store, "bronze", records, batch_id)
            _write_epoch(store, "refused_responses", refused, batch_id)

    responses = read_stream(spark, data_dir, "api_responses")
    run_job(responses.writeStream.foreachBatch(land), job, trigger_once)
    return _read_epochs(store, "bronze")
