"""Gold summaries kept current from changes of silver instead of rebuilt.

A silver row belongs to one group of each summary. When a key's row changes, it leaves its
old groups and joins the new ones, so only those groups need new figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.refine import refine
from tierline.operators.summarize import day_in_zone
from tierline.plans.applications import load_bronze, open_store
from tierline.plans.gold import gold_sort_order, publish_gold, stack_gold
from tierline.schemas import GOLD_TABLES, KEY
from tierline.session import materialize
from tierline.sources.tables import TableStore

GROUP = ["summary", "group_value"]
# The column whose distinct values are a summary's third measure.
EXTRA_COLUMNS = {"service_domain": "org_name", "state": "org_name", "organization": "service_domain"}


def has_extra(summary: Column) -> Column:
    return summary.isin(list(EXTRA_COLUMNS))


def memberships(silver: DataFrame) -> DataFrame:
    """The groups of each silver row: summary, group_value, email, extra.

    Rows without a creation time have no day.
    """
    groups = []
    for summary, (_, key, _) in GOLD_TABLES.items():
        value = F.date_format(day_in_zone(F.col("created_on"), "UTC"), "yyyy-MM-dd") if summary == "daily_trend" else F.col(key)
        group = F.struct(F.lit(summary).alias("summary"), value.alias("group_value"),
                         F.col(EXTRA_COLUMNS.get(summary, "email")).alias("extra"))
        groups.append(F.when(F.col("created_on").isNotNull(), group) if summary == "daily_trend" else group)
    return silver.select("email", F.explode(F.array_compact(F.array(*groups))).alias("g")).select(
        "g.summary", "g.group_value", "email", "g.extra")


def changed_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups that a row of only one of two silver states belongs to."""
    changed = before.subtract(after).unionByName(after.subtract(before))
    return memberships(changed).select(*GROUP).distinct()


def same_group(left: DataFrame, right: DataFrame) -> Column:
    return (left["summary"] == right["summary"]) & left["group_value"].eqNullSafe(right["group_value"])


def figures(silver: DataFrame, groups: DataFrame) -> DataFrame:
    """The gold rows of ``groups`` alone; groups without rows have zeros."""
    rows = memberships(silver)
    found = rows.join(groups, same_group(rows, groups), "left_semi").groupBy(*GROUP).agg(
        F.count("*").alias("applications"), F.count_distinct("email").alias("users"),
        F.count_distinct("extra").alias("extras"))
    extras = F.when(has_extra(groups["summary"]), F.coalesce("extras", F.lit(0)))
    return groups.join(found, same_group(groups, found), "left").select(
        groups["summary"], groups["group_value"], F.coalesce("applications", F.lit(0)).alias("total_applications"),
        F.coalesce("users", F.lit(0)).alias("unique_users"), extras.alias("extra_measure"))


def store_groups(store: TableStore, fresh: DataFrame) -> None:
    """Replace groups of the stored gold tables by ``fresh`` ones, all tables at once.

    Groups with no applications left are removed; all others stay as they are stored.
    """
    stored = stack_gold({name: store.read(table) for name, (table, _, _) in GOLD_TABLES.items()})
    whole = stored.join(fresh, same_group(stored, fresh), "left_anti").unionByName(
        fresh.where("total_applications > 0"))
    with store.together():
        for name, (table, key, extra) in GOLD_TABLES.items():
            columns = ["total_applications", "unique_users"] + ([F.col("extra_measure").alias(extra)] if extra else [])
            store.write(whole.where(F.col("summary") == name).select(F.col("group_value").alias(key), *columns),
                        table, sort_by=gold_sort_order(name))


def republish_changed(store: TableStore, before: DataFrame, after: DataFrame, silver: DataFrame) -> DataFrame:
    """Bring stored gold from one silver state to the next; returns the groups replaced.

    ``before`` and ``after`` need only hold the rows of keys that may have changed, while
    ``silver`` is the whole new state.
    """
    groups = materialize(changed_groups(before, after))
    fresh = materialize(figures(silver, groups))
    store_groups(store, fresh)
    return fresh


def gold_publish_incremental(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Republish the gold groups that the latest load changed; returns them.

    The store knows which load its gold tables describe. If that is neither the latest load
    nor the one before it, they are first published for the latter. Only keys that the
    latest load holds are compared.
    """
    store = open_store(spark, store_root, "gold_publish_incremental", data_dir)
    bronze = load_bronze(spark, data_dir)
    latest = bronze.agg(F.max("batch_id")).first()[0]
    earlier, load = bronze.where(F.col("batch_id") < F.lit(latest)), bronze.where(F.col("batch_id") == F.lit(latest))
    previous = earlier.agg(F.max("batch_id")).first()[0]
    silver = store.write(refine(bronze), "silver")
    before = refine(earlier)
    if store.mark("gold_load") not in (latest, previous) or store.mark("gold_load") is None:
        before = store.write(before, "silver_before")
        with store.together(gold_load=previous):
            publish_gold(store, before)
    loaded = materialize(refine(load).select(*KEY))

    def of_loaded(state: DataFrame) -> DataFrame:
        same = [state[k].eqNullSafe(loaded[k]) for k in KEY]
        return state.join(loaded, same, "left_semi")
    with store.together(gold_load=latest):
        return republish_changed(store, of_loaded(before), of_loaded(silver), silver)
