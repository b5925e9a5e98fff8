"""Taxi trip queries: fares and trips per pickup zone, day, hour and zone pair.

All of them are single-pass aggregations with partial (map-side) aggregation,
so the busiest zone is pre-summed inside every input partition before any
shuffle. Time buckets are computed from epoch microseconds and therefore do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.frames import preview, sum_by
from tierline.operators.summarize import top_n, utc_day
from tierline.plans.applications import open_store
from tierline.schemas import TRIP_COLUMNS
from tierline.sources.tables import read_input

MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_HOUR = 3_600_000_000


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trips")


def duration_minutes() -> Column:
    return (F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")) \
        / F.lit(MICROS_PER_MINUTE)


def usable_duration() -> Column:
    """Dropoff present and not before pickup."""
    return F.col("tpep_dropoff_datetime").isNotNull() & \
        (F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))


# --------------------------------------------------------------------------
# DataFrame-level operators


def fare_totals(trips: DataFrame) -> DataFrame:
    """Sum of non-null fares per pickup zone (null when all are null)."""
    return sum_by(trips, "pickup_zip", "fare_amount", "total_fare")


def quality_reasons(trips: DataFrame) -> DataFrame:
    """Add ``reasons``: why a trip row cannot be used, sorted by code point."""
    checks = [
        ("bad_dropoff", ~F.coalesce(usable_duration(), F.lit(False))),
        ("negative_fare", F.col("fare_amount") < 0),
        ("null_fare", F.col("fare_amount").isNull()),
        ("null_pickup_zip", F.col("pickup_zip").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return trips.withColumn("reasons", reasons)


# --------------------------------------------------------------------------
# queries


def fare_by_pickup_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fare per pickup zone over all trips, repeats and voids included."""
    return fare_totals(load_trips(spark, data_dir))


def trip_tables_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish an unchanged copy of trips, then the fare-per-zone table built
    from that copy by name; both tables are overwritten."""
    store = open_store(spark, store_root, "trip_tables_refresh", data_dir)
    with store.together():
        store.write(load_trips(spark, data_dir), "trips_copy", replace_schema=True)
        return store.write(fare_totals(store.read("trips_copy")), "fare_by_pickup_zip",
                           replace_schema=True)


def trips_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` trips; the limit is pushed into the scan. The command-line
    form (``tierline.cli trips-preview``) takes a catalog and a schema."""
    return preview(load_trips(spark, data_dir).select(*TRIP_COLUMNS), n)


def trip_quality_quarantine(spark: SparkSession, data_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Trip rows with at least one reason, stored in their own table; the rest
    go to the clean trips table. Returns the quarantined rows."""
    store = open_store(spark, store_root, "trip_quality_quarantine", data_dir)
    checked = quality_reasons(load_trips(spark, data_dir).select(*TRIP_COLUMNS))
    with store.together():
        store.write(checked.where(F.size("reasons") == 0).drop("reasons"), "trips_clean")
        return store.write(checked.where(F.size("reasons") > 0), "trips_quarantine")


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip (all six columns, nulls equal) with its copies."""
    return load_trips(spark, data_dir).groupBy(*TRIP_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("copies"))


def fare_by_zip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total and mean fare per pickup zone and UTC pickup day."""
    trips = load_trips(spark, data_dir)
    return trips.groupBy("pickup_zip", utc_day(F.col("tpep_pickup_datetime")).alias("pickup_date")) \
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"),
             F.avg("fare_amount").alias("avg_fare"))


def zip_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares and distance per pickup-to-dropoff zone pair."""
    return load_trips(spark, data_dir).groupBy("pickup_zip", "dropoff_zip").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"),
        F.sum("trip_distance").alias("total_distance"))


def trip_duration_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest duration (minutes) per pickup zone, usable times only."""
    trips = load_trips(spark, data_dir).where(usable_duration())
    return trips.withColumn("d", duration_minutes()).groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("d").alias("avg_duration_min"),
        F.max("d").alias("max_duration_min"))


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per UTC hour of day of pickup."""
    hour = F.pmod(F.floor(F.unix_micros("tpep_pickup_datetime") / F.lit(MICROS_PER_HOUR)),
                  F.lit(24)).cast("int")
    return load_trips(spark, data_dir).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"))


def top_pickup_zips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with the largest total fare (ties by zone)."""
    per_zone = load_trips(spark, data_dir).where(F.col("pickup_zip").isNotNull()) \
        .groupBy("pickup_zip").agg(F.sum("fare_amount").alias("total_fare"),
                                   F.count(F.lit(1)).alias("trips")) \
        .where(F.col("total_fare").isNotNull())
    ranked = top_n(per_zone, n, [F.col("total_fare").desc(), F.col("pickup_zip").asc()])
    return ranked.select("rank", "pickup_zip", "total_fare", "trips")


def fare_per_mile_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of fares over sum of miles per pickup zone (fare present, distance > 0)."""
    trips = load_trips(spark, data_dir) \
        .where(F.col("fare_amount").isNotNull() & (F.col("trip_distance") > 0))
    return trips.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"))


def lower_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact lower median of ``value`` per ``group`` (position ceil(n/2)).

    Rows are first reduced to (group, value, copies), so each group's work is
    bounded by its number of distinct values, not by its rows; a running sum
    over those sorted values then finds the median position.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("copies"))
    by_group = Window.partitionBy(group)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("n", F.sum("copies").over(by_group)) \
        .withColumn("upto", F.sum("copies").over(running))
    target = F.ceil(F.col("n") / 2)
    return ranked.where((F.col("upto") >= target) & (F.col("upto") - F.col("copies") < target)) \
        .select(group, F.col("n").alias("count"), F.col(value).alias("median"))


def median_fare_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median fare per pickup zone over non-null fares."""
    fares = load_trips(spark, data_dir).where(F.col("fare_amount").isNotNull())
    med = lower_median(fares, "pickup_zip", "fare_amount")
    return med.select("pickup_zip", F.col("count").alias("fares"),
                      F.col("median").alias("median_fare"))


def daily_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total fare and active pickup zones per UTC pickup day."""
    trips = load_trips(spark, data_dir)
    return trips.groupBy(utc_day(F.col("tpep_pickup_datetime")).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"),
        F.count_distinct("pickup_zip").alias("active_zones"))
