"""Publish all layers as named catalog tables that other tools can query.

Tables are written by Spark's own table writer. Where they lie is up to the catalog: each
stands in its schema's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.refine import refine
from tierline.plans.applications import load_bronze
from tierline.plans.gold import ROLLUPS, gold_sort_order
from tierline.session import materialize
from tierline.sources.tables import align_to_schema, read_table

REPORT_TABLE = "user_application_report"
GOLD_NAMES = {
    "service_domain": "service_domain_summary", "state": "state_summary", "organization": "organization_summary",
    "usage_channel": "usage_channel_summary", "daily_trend": "daily_application_trend"}


def write_table(df: DataFrame, schema: str, name: str, catalog: str | None = None, replace_schema: bool = True,
                fmt: str = "parquet", sort_by: list | None = None) -> DataFrame:
    """Create a catalog table or replace its rows; returns it read back by name.

    The rows are computed before the table is touched, so a failure among them leaves it as
    it was. With ``replace_schema=False`` new or retyped columns are refused and missing ones
    are null, as in ``align_to_schema``.
    """
    spark = df.sparkSession
    place = f"{catalog}.{schema}" if catalog else schema
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {place}")
    if not replace_schema and spark.catalog.tableExists(f"{place}.{name}"):
        df = align_to_schema(df, read_table(spark, name, catalog, schema).schema)
    ready = materialize(df)
    writer = (ready.orderBy(*sort_by) if sort_by else ready).write.format(fmt).mode("overwrite")
    folder = spark.catalog.getDatabase(place).locationUri
    if folder:
        writer = writer.option("path", f"{folder}/{name}")
    writer.option("overwriteSchema", str(replace_schema).lower()).saveAsTable(f"{place}.{name}")
    return read_table(spark, name, catalog, schema)


def publish_catalog(bronze: DataFrame, catalog: str | None = None) -> dict[str, DataFrame]:
    """Publish bronze, silver and gold; the tables by name, read back.

    Silver is built from the named bronze table and gold from the named silver table.
    Bronze keeps its schema.
    """
    landed = write_table(bronze, "bronze", REPORT_TABLE, catalog, replace_schema=False)
    silver = write_table(refine(landed), "silver", REPORT_TABLE, catalog)
    tables = {f"bronze.{REPORT_TABLE}": landed, f"silver.{REPORT_TABLE}": silver}
    for summary, name in GOLD_NAMES.items():
        tables[f"gold.{name}"] = write_table(ROLLUPS[summary](silver), "gold", name, catalog,
                                             sort_by=gold_sort_order(summary))
    return tables


def describe(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of each table, with its type and how often it is filled."""
    parts = []
    for table, df in tables.items():
        columns = [F.struct(F.lit(i).alias("column_position"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"), F.count("*").alias("row_count"),
                            F.count(f"`{f.name}`").alias("non_null_count")) for i, f in enumerate(df.schema, 1)]
        parts.append(df.agg(F.array(*columns).alias("c")).select(F.lit(table).alias("table_name"), F.inline("c")))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def report_catalog_publish(spark: SparkSession, data_dir: str, catalog: str | None = None) -> DataFrame:
    """Publish all layers in ``catalog`` (default: the session's) and describe them."""
    return describe(publish_catalog(load_bronze(spark, data_dir), catalog))
