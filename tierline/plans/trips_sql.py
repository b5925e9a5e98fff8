"""DuckDB SQL that states what the trip queries return.

Fare sums are taken as DECIMAL(18, 4) and cast back, so both engines agree
to the last printed digit regardless of summation order.
"""

_DAY = "CAST(timezone('UTC', tpep_pickup_datetime) AS DATE)"

FARE_BY_PICKUP_ZIP_SQL = """
SELECT pickup_zip, CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE) AS total_fare
FROM trips GROUP BY pickup_zip"""

TRIP_TABLES_REFRESH_SQL = FARE_BY_PICKUP_ZIP_SQL

TRIP_DEDUP_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip,
       dropoff_zip, count(*) AS copies
FROM trips GROUP BY ALL"""

FARE_BY_ZIP_DAILY_SQL = f"""
SELECT pickup_zip, {_DAY} AS pickup_date, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE) AS total_fare,
       avg(fare_amount) AS avg_fare
FROM trips GROUP BY 1, 2"""

ZIP_PAIR_FLOWS_SQL = """
SELECT pickup_zip, dropoff_zip, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE) AS total_fare,
       CAST(sum(CAST(trip_distance AS DECIMAL(18, 4))) AS DOUBLE) AS total_distance
FROM trips GROUP BY 1, 2"""

TRIP_DURATION_BY_ZIP_SQL = """
SELECT pickup_zip, count(*) AS trips,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0
         AS avg_duration_min,
       max(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0
         AS max_duration_min
FROM trips
WHERE tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
GROUP BY pickup_zip"""

HOURLY_TRIP_PROFILE_SQL = """
SELECT CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS hour, count(*) AS trips,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1"""

TOP_PICKUP_ZIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_fare DESC, pickup_zip) AS INTEGER) AS rank,
       pickup_zip, total_fare, trips FROM (
  SELECT pickup_zip, CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE) AS total_fare,
         count(*) AS trips
  FROM trips WHERE pickup_zip IS NOT NULL GROUP BY pickup_zip)
WHERE total_fare IS NOT NULL ORDER BY total_fare DESC, pickup_zip LIMIT 10"""

FARE_PER_MILE_BY_ZIP_SQL = """
SELECT pickup_zip, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE)
         / CAST(sum(CAST(trip_distance AS DECIMAL(18, 4))) AS DOUBLE) AS fare_per_mile
FROM trips WHERE fare_amount IS NOT NULL AND trip_distance > 0 GROUP BY pickup_zip"""

MEDIAN_FARE_BY_ZIP_SQL = """
SELECT pickup_zip, count(*) AS fares, quantile_disc(fare_amount, 0.5) AS median_fare
FROM trips WHERE fare_amount IS NOT NULL GROUP BY pickup_zip"""

DAILY_FARE_TOTALS_SQL = f"""
SELECT {_DAY} AS pickup_date, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE) AS total_fare,
       count(DISTINCT pickup_zip) AS active_zones
FROM trips GROUP BY 1"""

TRIP_QUALITY_QUARANTINE_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip,
       dropoff_zip, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime < tpep_pickup_datetime
           THEN 'bad_dropoff' END,
      CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
      CASE WHEN fare_amount IS NULL THEN 'null_fare' END,
      CASE WHEN pickup_zip IS NULL THEN 'null_pickup_zip' END], lambda x: x IS NOT NULL) AS reasons
  FROM trips)
WHERE len(reasons) > 0"""
