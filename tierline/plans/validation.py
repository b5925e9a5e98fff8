"""Layer validation jobs: row counts, reconciliation and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.quality import enforce, reconcile, row_count_report, validation_report
from tierline.operators.refine import refine
from tierline.plans import gold as gold_plans
from tierline.plans.applications import load_bronze, open_store
from tierline.schemas import GOLD_TABLES
from tierline.session import materialize
from tierline.sources.tables import TableStore, input_path

GOLD_TABLE_NAMES = [table for table, _, _ in GOLD_TABLES.values()]


def _layers(spark: SparkSession, data_dir: str):
    bronze = load_bronze(spark, data_dir)
    silver = materialize(refine(bronze))
    return bronze, silver, gold_plans.build_gold(silver)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts of bronze, silver and the five gold tables."""
    bronze, silver, gold = _layers(spark, data_dir)
    tables = {"bronze": bronze, "silver": silver}
    tables.update({GOLD_TABLES[name][0]: df for name, df in gold.items()})
    return row_count_report(spark, tables)


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and silver counts and rows removed; fails when silver is larger."""
    bronze = load_bronze(spark, data_dir)
    return enforce(reconcile(spark, bronze, refine(bronze)))


def gold_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gold summary: its total applications against the silver rows it
    must account for (rows with a creation time, for the daily trend)."""
    _, silver, gold = _layers(spark, data_dir)
    expected = silver.agg(F.count(F.lit(1)).alias("all"),
                          F.count("created_on").alias("dated")).first()
    totals = {}
    union = None
    for name, df in gold.items():
        part = df.agg(F.sum("total_applications").alias("t")).select(
            F.lit(name).alias("summary"), F.coalesce("t", F.lit(0)).cast("bigint").alias("t"))
        union = part if union is None else union.unionByName(part)
    totals = {r["summary"]: r["t"] for r in union.collect()}
    rows = []
    for name in gold:
        want = expected["dated"] if name == "daily_trend" else expected["all"]
        rows.append((name, totals[name], want, totals[name] == want))
    return spark.createDataFrame(
        rows, "summary string, observed_total bigint, expected_total bigint, passed boolean")


def publish_layers(spark: SparkSession, data_dir: str, store_root: str | None,
                   label: str) -> TableStore:
    """Refine the input bronze table into silver and publish the five gold
    tables. Bronze is the input itself, attached to the store by path rather
    than copied."""
    store = open_store(spark, store_root, label, data_dir)
    store.attach("bronze", input_path(data_dir, "application_records"))
    silver = store.write(refine(store.read("bronze")), "silver", replace_schema=True)
    gold_plans.publish_gold(store, silver)
    return store


def layer_validation_report(spark: SparkSession, data_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Publish bronze, silver and gold, then report the fifteen layer checks;
    fails after reporting when any check fails."""
    store = publish_layers(spark, data_dir, store_root, "layer_validation_report")
    report = validation_report(store, "bronze", "silver", GOLD_TABLE_NAMES)
    return enforce(report)
