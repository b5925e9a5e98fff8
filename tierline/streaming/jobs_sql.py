"""DuckDB SQL that states what the streaming jobs hold once every input row
has been consumed: the same rows as their batch counterparts."""

from tierline.plans.applications_sql import DAILY_APPLICATION_TREND_SQL, SILVER_ROWS_SQL
from tierline.plans.audits_sql import LATE_RECORD_REPORT_SQL
from tierline.plans.trips_sql import FARE_BY_PICKUP_ZIP_SQL

STREAMING_SILVER_UPSERT_SQL = SILVER_ROWS_SQL

STREAMING_DAILY_TREND_SQL = DAILY_APPLICATION_TREND_SQL

STREAMING_LATE_RECORD_MONITOR_SQL = LATE_RECORD_REPORT_SQL

STREAMING_FARE_BY_ZIP_SQL = FARE_BY_PICKUP_ZIP_SQL

STREAMING_TRIP_DEDUP_SQL = """
SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       pickup_zip, dropoff_zip
FROM trips"""

STREAMING_HOURLY_TRIPS_SQL = """
SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS window_start, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 4))) AS DOUBLE) AS total_fare
FROM trips GROUP BY 1"""
