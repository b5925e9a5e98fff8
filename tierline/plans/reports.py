"""The daily reporting run: silver is refined and stored once, and all reports read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.quality import row_count_report
from tierline.plans import applications
from tierline.plans.applications import load_silver, open_store

REPORTS = {
    "monthly_application_trend": applications.monthly_application_trend,
    "weekly_application_trend": applications.weekly_application_trend,
    "daily_trend_kolkata": applications.daily_trend_kolkata,
    "rolling_7day_trend": applications.rolling_7day_trend,
    "new_users_by_day": applications.new_users_by_day,
    "channel_share_by_month": applications.channel_share_by_month,
    "user_cohort_retention": applications.user_cohort_retention,
    "state_domain_matrix": applications.state_domain_matrix,
    "city_summary": applications.city_summary,
    "org_flags_summary": applications.org_flags_summary,
    "industry_type_summary": applications.industry_type_summary,
    "email_domain_summary": applications.email_domain_summary,
    "update_lag_by_domain": applications.update_lag_by_domain,
    "user_application_history": applications.user_application_history,
    "api_key_reuse_report": applications.api_key_reuse_report,
    "applications_per_user_distribution": applications.applications_per_user_distribution,
    "top_organizations": applications.top_organizations,
    "org_top_domain": applications.org_top_domain,
    "org_attribute_conflicts": applications.org_attribute_conflicts,
}


def silver_reports_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish every silver report as a table of its own; returns their row counts.

    All reports are published together, so they describe the same silver, and if one fails
    all tables stay as they were.
    """
    store = open_store(spark, store_root, "silver_reports_refresh", data_dir)
    with store.together():
        silver = store.write(load_silver(spark, data_dir), "silver")
        for name, report in REPORTS.items():
            store.write(report(spark, data_dir, silver=silver), name)
    return row_count_report(spark, {name: store.read(name) for name in REPORTS}).withColumnRenamed(
        "table_name", "report_name")
