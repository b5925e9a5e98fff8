"""Application report queries over the landed records.

Each query reads ``application_records`` (the bronze table) from ``data_dir``,
refines it into silver with ``tierline.operators.refine.refine`` and answers
one question about registered applications. Reports also take a stored ``silver``, so that
many of them can share one refinement (see ``tierline.plans.reports``). Queries that publish a table
write it into a ``TableStore``; by default one under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.text import email_domain
from tierline.operators.refine import refine
from tierline.operators.summarize import summarize, top_n, utc_day, utc_month
from tierline.operators.quality import row_counts
from tierline.plans import gold as gold_plans
from tierline.session import materialize
from tierline.sources.tables import TableStore, read_input

log = logging.getLogger(__name__)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "application_records")


def load_silver(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Silver refined from the landed records of ``data_dir``, or ``stored`` if given."""
    return refine(load_bronze(spark, data_dir)) if stored is None else stored


def open_store(spark: SparkSession, store_root: str | None, label: str,
               data_dir: str) -> TableStore:
    """The store a job writes to: ``store_root`` when given, else a folder for
    this job and input folder under the session's shared checkpoint folder."""
    if store_root:
        return TableStore(spark, store_root)
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore.in_checkpoint_dir(spark, f"{label}/{source}")


# --------------------------------------------------------------------------
# silver and gold


def silver_refine(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Refine bronze into the silver table and store it (schema replaced).

    Returns silver read back from the store; the bronze and silver row counts
    are logged.
    """
    store = open_store(spark, store_root, "silver_refine", data_dir)
    bronze = load_bronze(spark, data_dir)
    silver = store.write(refine(bronze), "silver", replace_schema=True)
    counts = row_counts({"bronze": bronze, "silver": silver})
    log.info("bronze rows: %d, silver rows: %d", counts["bronze"], counts["silver"])
    return silver


def _publish_one(spark: SparkSession, data_dir: str, store_root: str | None,
                 summary: str) -> DataFrame:
    store = open_store(spark, store_root, f"gold_{summary}", data_dir)
    stored = gold_plans.publish_summary(store, load_silver(spark, data_dir), summary)
    return stored.orderBy(*gold_plans.gold_sort_order(summary))


def service_domain_summary(spark: SparkSession, data_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Gold: applications, distinct users and organizations per service domain."""
    return _publish_one(spark, data_dir, store_root, "service_domain")


def state_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Gold: applications, distinct users and organizations per state."""
    return _publish_one(spark, data_dir, store_root, "state")


def organization_summary(spark: SparkSession, data_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Gold: applications, distinct users and service domains used per org name."""
    return _publish_one(spark, data_dir, store_root, "organization")


def usage_channel_summary(spark: SparkSession, data_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Gold: applications and distinct users per usage channel."""
    return _publish_one(spark, data_dir, store_root, "usage_channel")


def daily_application_trend(spark: SparkSession, data_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Gold: applications and distinct users per UTC creation day."""
    return _publish_one(spark, data_dir, store_root, "daily_trend")


def gold_publish(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish all five gold tables from one silver and return them stacked."""
    store = open_store(spark, store_root, "gold_publish", data_dir)
    silver = materialize(load_silver(spark, data_dir))
    return gold_plans.stack_gold(gold_plans.publish_gold(store, silver))


# --------------------------------------------------------------------------
# trends


def daily_trend_kolkata(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Daily trend bucketed by the calendar day in India time (UTC+05:30)."""
    return gold_plans.daily_trend_rollup(load_silver(spark, data_dir, silver), zone="Asia/Kolkata")


def monthly_application_trend(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Applications, distinct users and organizations per UTC creation month."""
    silver = load_silver(spark, data_dir, silver).where(F.col("created_on").isNotNull())
    return summarize(silver.withColumn("application_month", utc_month(F.col("created_on"))),
                     "application_month",
                     distinct={"unique_users": "email", "unique_organizations": "org_name"})


def weekly_application_trend(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Applications and distinct users per UTC week starting Monday."""
    silver = load_silver(spark, data_dir, silver).where(F.col("created_on").isNotNull())
    day = utc_day(F.col("created_on"))
    # dayofweek: Sunday=1 .. Saturday=7; Monday-based offset is (dow + 5) % 7.
    week_start = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return summarize(silver.withColumn("week_start", week_start), "week_start",
                     distinct={"unique_users": "email"})


def rolling_7day_trend(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Per day with rows: that day's applications, and applications and
    distinct users over the day and the six days before it.

    Each distinct (day, email) pair and each daily count is spread to the
    seven days whose window covers it, then summed or counted per day; no
    global window or per-day collection is needed.
    """
    silver = load_silver(spark, data_dir, silver).where(F.col("created_on").isNotNull()) \
        .select(utc_day(F.col("created_on")).alias("day"), "email")
    covered = F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 6))).alias("target")
    daily = silver.groupBy("day").agg(F.count(F.lit(1)).alias("applications_day"))
    window_apps = daily.select(covered, "applications_day") \
        .groupBy("target").agg(F.sum("applications_day").alias("applications_7d"))
    window_users = silver.where(F.col("email").isNotNull()).select("day", "email").distinct() \
        .select(covered, "email") \
        .groupBy("target").agg(F.count_distinct("email").alias("unique_users_7d"))
    return (daily.join(window_apps, daily.day == window_apps.target)
            .drop("target")
            .join(window_users, F.col("day") == window_users.target, "left")
            .select("day", "applications_day", "applications_7d",
                    F.coalesce("unique_users_7d", F.lit(0)).cast("bigint").alias("unique_users_7d")))


def new_users_by_day(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Users whose first application is on each UTC day, with the running total."""
    silver = load_silver(spark, data_dir, silver) \
        .where(F.col("email").isNotNull() & F.col("created_on").isNotNull())
    first = silver.groupBy("email").agg(F.min(utc_day(F.col("created_on"))).alias("first_day"))
    per_day = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("new_users"))
    # One row per calendar day: a running sum over at most a few thousand rows.
    running = Window.orderBy("first_day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_users", F.sum("new_users").over(running))


def channel_share_by_month(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Each usage channel's share of the month's applications (UTC months)."""
    silver = load_silver(spark, data_dir, silver).where(F.col("created_on").isNotNull())
    counts = silver.groupBy(utc_month(F.col("created_on")).alias("month"), "usage_channel") \
        .agg(F.count(F.lit(1)).alias("applications"))
    month_total = F.sum("applications").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("applications") / month_total)


def user_cohort_retention(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Users per first-application month who are active again N months later."""
    silver = load_silver(spark, data_dir, silver) \
        .where(F.col("email").isNotNull() & F.col("created_on").isNotNull())
    active = silver.select("email", F.trunc(utc_day(F.col("created_on")), "month").alias("month")) \
        .distinct()
    cohort = F.min("month").over(Window.partitionBy("email"))
    with_cohort = active.withColumn("cohort", cohort)
    offsets = with_cohort.groupBy("cohort", F.months_between("month", "cohort").cast("int")
                                  .alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    sizes = offsets.where("month_offset = 0").select("cohort", F.col("active_users").alias("cohort_size"))
    return offsets.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset",
        "active_users", "cohort_size")


# --------------------------------------------------------------------------
# breakdowns


def state_domain_matrix(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Applications and distinct users per (state, service domain) pair."""
    return summarize(load_silver(spark, data_dir, silver), ["state", "service_domain"],
                     distinct={"unique_users": "email"})


def city_summary(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Applications, users and organizations per (state, city)."""
    return summarize(load_silver(spark, data_dir, silver), ["state", "city"],
                     distinct={"unique_users": "email", "unique_organizations": "org_name"})


def org_flags_summary(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Applications and organizations per combination of the three org flags."""
    return summarize(load_silver(spark, data_dir, silver),
                     ["is_startup", "is_dpiit_certified", "is_interested_in_api_integration"],
                     count_as="applications", distinct={"organizations": "org_name"})


def industry_type_summary(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Applications, users and organizations per (org type, industry)."""
    return summarize(load_silver(spark, data_dir, silver), ["org_type", "industry_type"],
                     count_as="applications",
                     distinct={"unique_users": "email", "organizations": "org_name"})


def email_domain_summary(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Applications, users and organizations per lower-cased email domain."""
    silver = load_silver(spark, data_dir, silver).withColumn("email_domain", email_domain(F.col("email")))
    return summarize(silver, "email_domain", count_as="applications",
                     distinct={"unique_users": "email", "organizations": "org_name"})


def update_lag_by_domain(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Mean and greatest hours from creation to last update, per service domain."""
    silver = load_silver(spark, data_dir, silver) \
        .where(F.col("created_on").isNotNull() & F.col("updated_on").isNotNull())
    lag = (F.unix_micros("updated_on") - F.unix_micros("created_on")) / F.lit(3_600_000_000.0)
    return silver.withColumn("lag", lag).groupBy("service_domain").agg(
        F.count(F.lit(1)).alias("updated_rows"),
        F.avg("lag").alias("avg_lag_hours"),
        F.max("lag").alias("max_lag_hours"))


def domain_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service domains as rows, usage channels as columns, application counts
    in the cells (0 where a pair has no rows); a missing channel is the
    column '(none)'. ``total_applications`` is the row total."""
    silver = load_silver(spark, data_dir) \
        .withColumn("channel", F.coalesce(F.col("usage_channel"), F.lit("(none)")))
    pair_counts = silver.groupBy("service_domain", "channel").agg(F.count(F.lit(1)).alias("n"))
    wide = pair_counts.groupBy("service_domain").pivot("channel").agg(F.first("n"))
    channels = [c for c in wide.columns if c != "service_domain"]
    filled = wide.fillna(0, subset=channels)
    total = sum((F.col(f"`{c}`") for c in channels), F.lit(0)).cast("bigint")
    return filled.select("service_domain", total.alias("total_applications"),
                         *[F.col(f"`{c}`").cast("bigint").alias(c) for c in sorted(channels)])


# --------------------------------------------------------------------------
# users and organizations


def user_application_history(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Per user (exact email): applications, keys, organizations and times."""
    silver = load_silver(spark, data_dir, silver).where(F.col("email").isNotNull())
    return silver.groupBy("email").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("api_key_name").alias("api_keys"),
        F.count_distinct("org_name").alias("organizations"),
        F.min("created_on").alias("first_created"),
        F.max("created_on").alias("last_created"),
        F.max("updated_on").alias("last_updated"))


def api_key_reuse_report(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """API key names used by two or more distinct users."""
    silver = load_silver(spark, data_dir, silver).where(F.col("api_key_name").isNotNull())
    return silver.groupBy("api_key_name").agg(
        F.count_distinct("email").alias("users"),
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("org_name").alias("organizations")).where("users >= 2")


def applications_per_user_distribution(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """How many users hold one, two, three ... applications."""
    silver = load_silver(spark, data_dir, silver).where(F.col("email").isNotNull())
    per_user = silver.groupBy("email").agg(F.count(F.lit(1)).alias("applications"))
    return per_user.groupBy("applications").agg(F.count(F.lit(1)).alias("users"))


def _named_orgs(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("org_name").isNotNull() & (F.col("org_name") != ""))


def top_organizations(spark: SparkSession, data_dir: str, n: int = 20, silver: DataFrame | None = None) -> DataFrame:
    """The ``n`` organizations with the most applications (ties by name)."""
    per_org = summarize(_named_orgs(load_silver(spark, data_dir, silver)), "org_name",
                        distinct={"unique_users": "email"})
    ranked = top_n(per_org, n, [F.col("total_applications").desc(), F.col("org_name").asc()])
    return ranked.select("rank", "org_name", "total_applications", "unique_users")


def org_top_domain(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Each organization's most used service domain and its row count.

    Counts per (organization, domain) are reduced per organization in one
    aggregation: the smallest (-count, domain) pair is the top domain.
    """
    silver = load_silver(spark, data_dir, silver).where(F.col("org_name").isNotNull())
    pairs = silver.groupBy("org_name", "service_domain").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("service_domain").isNotNull(),
                        F.struct((-F.col("n")).alias("neg"), F.col("service_domain").alias("d"))))
    per_org = pairs.groupBy("org_name").agg(F.sum("n").alias("org_rows"), best.alias("best"))
    return per_org.select(
        "org_name", "org_rows",
        F.col("best.d").alias("top_service_domain"),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("domain_rows"))


def org_attribute_conflicts(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Organizations whose rows disagree on state or GST number.

    Distinct (organization, value) pairs are formed first, so the value lists
    built at the end hold only distinct values of conflicting organizations.
    """
    silver = _named_orgs(load_silver(spark, data_dir, silver))
    rows = silver.groupBy("org_name").agg(F.count(F.lit(1)).alias("rows"))

    def values(column: str, alias: str) -> DataFrame:
        distinct = silver.where(F.col(column).isNotNull()).select("org_name", column).distinct()
        return distinct.groupBy("org_name").agg(
            F.sort_array(F.collect_list(column)).alias(alias))

    states, gsts = values("state", "states"), values("gst", "gsts")
    empty = F.array().cast("array<string>")
    out = rows.join(states, "org_name", "left").join(gsts, "org_name", "left").select(
        "org_name", F.coalesce("states", empty).alias("states"),
        F.coalesce("gsts", empty).alias("gsts"), "rows")
    return out.where((F.size("states") > 1) | (F.size("gsts") > 1))
