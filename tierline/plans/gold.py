"""Gold summaries of silver: service domain, state, organization, usage
channel and daily trend, plus their publication to a table store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.frames import drop_nulls, with_day
from tierline.operators.summarize import summarize
from tierline.schemas import GOLD_TABLES
from tierline.sources.tables import TableStore


def service_domain_rollup(silver: DataFrame) -> DataFrame:
    """Applications, distinct users and organizations per service domain."""
    return summarize(silver, "service_domain",
                     distinct={"unique_users": "email", "unique_organizations": "org_name"})


def state_rollup(silver: DataFrame) -> DataFrame:
    """Applications, distinct users and organizations per organization state."""
    return summarize(silver, "state",
                     distinct={"unique_users": "email", "unique_organizations": "org_name"})


def organization_rollup(silver: DataFrame) -> DataFrame:
    """Applications, distinct users and distinct service domains per org name."""
    return summarize(silver, "org_name",
                     distinct={"unique_users": "email", "service_domains_used": "service_domain"})


def usage_channel_rollup(silver: DataFrame) -> DataFrame:
    """Applications and distinct users per usage channel."""
    return summarize(silver, "usage_channel", distinct={"unique_users": "email"})


def with_application_date(silver: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rows with a creation time, plus ``application_date`` ('yyyy-MM-dd' in ``zone``)."""
    return with_day(drop_nulls(silver, ["created_on"]), "created_on", "application_date", zone)


def daily_trend_rollup(silver: DataFrame, zone: str = "UTC") -> DataFrame:
    """Applications and distinct users per creation day; days without rows are absent."""
    return summarize(with_application_date(silver, zone), "application_date",
                     distinct={"unique_users": "email"})


ROLLUPS = {
    "service_domain": service_domain_rollup,
    "state": state_rollup,
    "organization": organization_rollup,
    "usage_channel": usage_channel_rollup,
    "daily_trend": daily_trend_rollup,
}


def gold_sort_order(summary: str) -> list:
    """Stored order: the trend by date ascending, the others by total descending."""
    _, key, _ = GOLD_TABLES[summary]
    if summary == "daily_trend":
        return [F.col(key).asc()]
    return [F.col("total_applications").desc(), F.col(key).asc_nulls_last()]


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """The five gold summaries of ``silver``, unsorted, keyed by summary name."""
    return {name: fn(silver) for name, fn in ROLLUPS.items()}


def publish_summary(store: TableStore, silver: DataFrame, summary: str) -> DataFrame:
    """Overwrite one gold table (schema replaced) with rows in stored order."""
    table, _, _ = GOLD_TABLES[summary]
    return store.write(ROLLUPS[summary](silver), table, replace_schema=True,
                       sort_by=gold_sort_order(summary))


def publish_gold(store: TableStore, silver: DataFrame) -> dict[str, DataFrame]:
    """Overwrite all five gold tables; returns them read back from the store.

    The five writes are independent Spark jobs submitted from parallel
    threads, so the cluster runs them side by side. The tables change
    together: a failure leaves all five as they were.
    """
    with store.together(), ThreadPoolExecutor(max_workers=len(ROLLUPS)) as pool:
        futures = {name: pool.submit(publish_summary, store, silver, name) for name in ROLLUPS}
        return {name: future.result() for name, future in futures.items()}


def stack_gold(gold: dict[str, DataFrame]) -> DataFrame:
    """The five summaries as one table: summary, group_value, total_applications,
    unique_users, extra_measure (the third measure, null where there is none)."""
    parts = []
    for name, df in gold.items():
        _, key, extra = GOLD_TABLES[name]
        parts.append(df.select(
            F.lit(name).alias("summary"),
            F.col(key).cast("string").alias("group_value"),
            F.col("total_applications"),
            F.col("unique_users"),
            (F.col(extra) if extra else F.lit(None)).cast("bigint").alias("extra_measure"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
