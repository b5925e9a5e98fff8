"""Layer checks: existence, non-empty, row-count reconciliation.

Checks return report rows instead of raising, so one run reports every
check; ``enforce`` then fails the job on the first failed row. Row counts of
several tables are taken in one Spark job (a union of one-row aggregates).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tierline.sources.tables import TableStore

log = logging.getLogger(__name__)

REPORT_SCHEMA = StructType([
    StructField("step", IntegerType(), False),
    StructField("check_name", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("observed", LongType(), True),
    StructField("passed", BooleanType(), False),
])

RECONCILE_SCHEMA = StructType([
    StructField("bronze_count", LongType(), False),
    StructField("silver_count", LongType(), False),
    StructField("removed", LongType(), False),
    StructField("passed", BooleanType(), False),
])


class ValidationError(RuntimeError):
    """A layer check failed."""


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Exact row counts of several DataFrames, computed in one job."""
    if not tables:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["table_name"]: r["row_count"] for r in union.collect()}


def row_count_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count."""
    counts = row_counts(tables)
    return spark.createDataFrame([(n, counts[n]) for n in tables],
                                 "table_name string, row_count bigint")


def reconcile(spark: SparkSession, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze and silver counts, rows removed, and whether silver is no larger."""
    counts = row_counts({"bronze": bronze, "silver": silver})
    removed = counts["bronze"] - counts["silver"]
    return spark.createDataFrame([(counts["bronze"], counts["silver"], removed, removed >= 0)],
                                 RECONCILE_SCHEMA)


def validation_report(store: TableStore, bronze: str, silver: str,
                      gold: list[str]) -> DataFrame:
    """Existence and non-empty checks of bronze, silver and the gold tables,
    plus 'silver_not_larger', as numbered report rows.

    Steps: bronze exists, bronze non_empty, silver exists, silver non_empty,
    silver_not_larger, then exists and non_empty for each gold table.
    """
    order = [bronze, silver] + list(gold)
    present = {name: store.exists(name) for name in order}
    counts = row_counts({name: store.read(name) for name in order if present[name]})
    rows = []

    def add(check: str, table: str, observed, passed: bool) -> None:
        rows.append(Row(step=len(rows) + 1, check_name=check, table_name=table,
                        observed=observed, passed=bool(passed)))

    def exists_and_rows(table: str) -> None:
        add("exists", table, 1 if present[table] else 0, present[table])
        n = counts.get(table)
        add("non_empty", table, n, n is not None and n > 0)

    exists_and_rows(bronze)
    exists_and_rows(silver)
    if present[bronze] and present[silver]:
        diff = counts[bronze] - counts[silver]
        add("silver_not_larger", silver, diff, diff >= 0)
    else:
        add("silver_not_larger", silver, None, False)
    for table in gold:
        exists_and_rows(table)
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``ValidationError`` naming every failed check; else return the report."""
    rows = report.collect()
    for row in rows:
        log.log(logging.INFO if row["passed"] else logging.ERROR, "check %s", row.asDict())
    failed = [r for r in rows if not r["passed"]]
    if failed:
        described = [r.asDict() for r in failed]
        detail = "; ".join(f"{d.get('check_name', 'check')} on {d.get('table_name', 'tables')}"
                           for d in described)
        raise ValidationError(f"{len(failed)} check(s) failed: {detail}")
    return report
