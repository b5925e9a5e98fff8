"""Erase users from all layers on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.refine import refine
from tierline.plans.applications import load_bronze, open_store
from tierline.plans.gold import publish_gold
from tierline.schemas import GOLD_TABLES
from tierline.sources.tables import TableStore

ERASED_BY_DEFAULT = ("qa.loadbot@jansetu.example",)
LAYERS = ["bronze", "silver", *(table for table, _, _ in GOLD_TABLES.values())]


def address(email: Column) -> Column:
    """An address without outer white space of any kind and in lower case."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def layer_sizes(store: TableStore) -> DataFrame:
    """Rows of each layer's table, and the applications that a gold table counts."""
    parts = [store.read(name).agg(
        F.count("*").alias("rows"),
        (F.coalesce(F.sum("total_applications"), F.lit(0)) if name.startswith("gold") else F.lit(None).cast("bigint"))
        .alias("applications")).select(F.lit(name).alias("table_name"), "*") for name in LAYERS]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def build_layers(store: TableStore, bronze: DataFrame) -> None:
    with store.together():
        silver = store.write(refine(store.write(bronze, "bronze")), "silver")
        publish_gold(store, silver)


def erase_users(store: TableStore, emails: list[str]) -> None:
    """Rebuild all layers without the rows of ``emails`` and delete their replaced files.

    Addresses match whatever their case and outer white space; rows without one stay. Only
    files that this ``store`` object wrote are deleted. Versions that earlier runs left are
    the storage's retention rule to delete, as are backups.
    """
    spark = store.spark
    wanted = spark.createDataFrame([(e,) for e in emails], "erased string").select(address(F.col("erased")).alias("erased"))
    bronze = store.read("bronze")
    build_layers(store, bronze.join(F.broadcast(wanted.distinct()), address(bronze["email"]) == F.col("erased"), "left_anti"))
    # The first call finds what was replaced and the second deletes it.
    store.drop_replaced()
    store.drop_replaced()


def user_erasure(spark: SparkSession, data_dir: str, emails: list[str] | None = None,
                 store_root: str | None = None) -> DataFrame:
    """Erase users from bronze, silver and gold; each table's size before and after."""
    store = open_store(spark, store_root, "user_erasure", data_dir)
    build_layers(store, load_bronze(spark, data_dir))
    sizes = [{r["table_name"]: r for r in layer_sizes(store).collect()}]
    erase_users(store, list(ERASED_BY_DEFAULT if emails is None else emails))
    sizes.append({r["table_name"]: r for r in layer_sizes(store).collect()})
    return spark.createDataFrame(
        [(name, *(s[name]["rows"] for s in sizes), *(s[name]["applications"] for s in sizes)) for name in LAYERS],
        "table_name string, rows_before bigint, rows_after bigint, applications_before bigint, applications_after bigint")
