"""Physical plans: the shapes that keep the jobs scalable."""

from __future__ import annotations

import pytest

from tierline.plans import analytics, applications, audits, gold, trips


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivor_pick_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_of(applications.load_silver(spark, sf0001))
    # The tree prints top-down: the final limit above the shuffle, the partial one below it.
    assert plan.index("Final") < plan.index("Exchange hashpartitioning") < plan.index("Partial")


def test_each_document_is_parsed_once(spark, sf0001):
    assert plan_of(applications.load_silver(spark, sf0001)).count("from_json") == 2


def test_trip_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(trips.fare_per_mile_by_zip(spark, sf0001))
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(fare_amount), " \
           "GreaterThan(trip_distance,0.0)]" in plan
    assert "ReadSchema: struct<trip_distance:double,fare_amount:double,pickup_zip:int>" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, sf0001):
    plan = plan_of(trips.fare_by_pickup_zip(spark, sf0001))
    assert "partial_sum" in plan
    plan = plan_of(gold.service_domain_rollup(applications.load_silver(spark, sf0001)))
    assert "partial_count" in plan and "Expand" in plan


@pytest.mark.parametrize("query", [
    applications.daily_trend_kolkata, applications.rolling_7day_trend,
    applications.org_top_domain, audits.column_null_profile, audits.near_duplicate_keys,
    applications.monthly_application_trend, applications.user_cohort_retention,
    trips.median_fare_by_zip, trips.hourly_trip_profile, trips.fare_by_zip_daily,
    analytics.trip_anomaly_detection,
    analytics.approx_fare_quantiles_by_zip,
])
def test_no_python_in_the_plan(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
