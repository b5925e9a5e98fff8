"""Each query with reference SQL returns exactly what its SQL states (sf0.01)."""

from __future__ import annotations

import pytest

from tests.duckdb_compare import assert_same, duck
from tierline.plans import applications, applications_sql, trips, trips_sql

APPLICATION_QUERIES = [
    "service_domain_summary", "state_summary", "organization_summary", "usage_channel_summary",
    "daily_application_trend", "daily_trend_kolkata", "monthly_application_trend",
    "weekly_application_trend", "state_domain_matrix", "city_summary", "org_flags_summary",
    "industry_type_summary", "user_application_history", "api_key_reuse_report",
    "applications_per_user_distribution", "top_organizations", "update_lag_by_domain",
]
TRIP_QUERIES = [
    "fare_by_pickup_zip", "trip_dedup", "fare_by_zip_daily", "zip_pair_flows",
    "trip_duration_by_zip", "hourly_trip_profile", "top_pickup_zips", "fare_per_mile_by_zip",
    "median_fare_by_zip", "daily_fare_totals", "trip_quality_quarantine", "trip_tables_refresh",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(data_root):
    return duck(f"{data_root}/odd")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", APPLICATION_QUERIES)
def test_application_query(spark, data_root, con, odd_con, tmp_store, name, folder):
    fn = getattr(applications, name)
    kwargs = {"store_root": tmp_store} if "store_root" in fn.__code__.co_varnames else {}
    assert_same(fn(spark, f"{data_root}/{folder}", **kwargs), con if folder == "sf0.01" else odd_con,
                getattr(applications_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", TRIP_QUERIES)
def test_trip_query(spark, data_root, con, odd_con, tmp_store, name, folder):
    fn = getattr(trips, name)
    kwargs = {"store_root": tmp_store} if "store_root" in fn.__code__.co_varnames else {}
    assert_same(fn(spark, f"{data_root}/{folder}", **kwargs), con if folder == "sf0.01" else odd_con,
                getattr(trips_sql, name.upper() + "_SQL"))


def test_silver_rows(spark, sf001, con):
    assert_same(applications.load_silver(spark, sf001), con, applications_sql.SILVER_ROWS_SQL)


def test_silver_rows_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(applications.load_silver(spark, odd), duck(odd), applications_sql.SILVER_ROWS_SQL)


def test_silver_refine_stores_silver(spark, sf001, con, tmp_store):
    stored = applications.silver_refine(spark, sf001, store_root=tmp_store)
    assert_same(stored, con, applications_sql.SILVER_REFINE_SQL)


MORE = {
    "email_domain_summary": ("applications", "applications_sql"),
    "channel_share_by_month": ("applications", "applications_sql"),
    "new_users_by_day": ("applications", "applications_sql"),
    "rolling_7day_trend": ("applications", "applications_sql"),
    "user_cohort_retention": ("applications", "applications_sql"),
    "org_top_domain": ("applications", "applications_sql"),
    "org_attribute_conflicts": ("applications", "applications_sql"),
    "gold_publish": ("applications", "applications_sql"),
    "layer_row_counts": ("validation", "validation_sql"),
    "bronze_silver_reconcile": ("validation", "validation_sql"),
    "gold_consistency_check": ("validation", "validation_sql"),
    "silver_as_of_batch": ("history", "history_sql"),
    "silver_incremental_merge": ("history", "history_sql"),
    "duplicate_key_report": ("audits", "audits_sql"),
    "ingestion_batch_stats": ("audits", "audits_sql"),
    "late_record_report": ("audits", "audits_sql"),
    "timestamp_parse_audit": ("audits", "audits_sql"),
    "quarantine_bad_records": ("audits", "audits_sql"),
    "near_duplicate_keys": ("audits", "audits_sql"),
    "column_null_profile": ("audits", "audits_sql"),
    "streaming_silver_upsert": ("jobs", "jobs_sql"),
    "streaming_daily_trend": ("jobs", "jobs_sql"),
    "streaming_late_record_monitor": ("jobs", "jobs_sql"),
    "streaming_fare_by_zip": ("jobs", "jobs_sql"),
    "streaming_trip_dedup": ("jobs", "jobs_sql"),
    "streaming_hourly_trips": ("jobs", "jobs_sql"),
    "parse_org_fields": ("audits", "audits_sql"),
    "parse_application_fields": ("audits", "audits_sql"),
    "layer_validation_report": ("validation", "validation_sql"),
    "gold_snapshot_diff": ("history", "history_sql"),
    "silver_change_history": ("history", "history_sql"),
}


@pytest.mark.parametrize("name", sorted(MORE))
def test_more_queries(spark, sf001, con, tmp_path, name):
    import importlib
    module_name, sql_module = MORE[name]
    package = "tierline.streaming" if module_name == "jobs" else "tierline.plans"
    fn = getattr(importlib.import_module(f"{package}.{module_name}"), name)
    sql = getattr(importlib.import_module(f"{package}.{sql_module}"), name.upper() + "_SQL")
    kwargs = {"store_root": str(tmp_path / "store")} if "store_root" in fn.__code__.co_varnames else {}
    old = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ckpt"))
    try:
        assert_same(fn(spark, sf001, **kwargs), con, sql)
    finally:
        spark.sparkContext.setCheckpointDir(old)
