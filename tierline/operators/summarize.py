"""Grouped summaries with exact counts, sums and distinct counts.

Distinct counts stay exact: Spark rewrites them into a two-level aggregation
(group, value) then (group), so a group holding a third of all rows is spread
over its distinct values before the final, already partial, merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize(df: DataFrame, by: list[str] | str, count_as: str = "total_applications",
              distinct: dict[str, str] | None = None,
              extra: dict[str, Column] | None = None) -> DataFrame:
    """Row count plus exact distinct counts per group; null keys form a group.

    ``distinct`` maps output name to the column whose distinct non-null values
    are counted ('' counts as a value).
    """
    by = [by] if isinstance(by, str) else list(by)
    aggs = [F.count(F.lit(1)).alias(count_as)]
    aggs += [F.count_distinct(F.col(c)).alias(name) for name, c in (distinct or {}).items()]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return df.groupBy(*by).agg(*aggs)


def sort_by_count_desc(df: DataFrame, measure: str, key: list[str] | str) -> DataFrame:
    """Sort by a measure descending; ties by key ascending, nulls last."""
    key = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in key])


def top_n(df: DataFrame, n: int, order: list[Column], rank_as: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each partition keeps
    its own top ``n`` and only those rows reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_as, F.row_number().over(Window.orderBy(*order)).cast("int"))


def day_in_zone(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in a named time zone, as a DATE.

    The instant is read as wall-clock time in the session zone and converted
    to ``zone``, so the result does not depend on the session setting.
    """
    wall_clock = F.convert_timezone(F.current_timezone(), F.lit(zone),
                                    ts.cast("timestamp_ntz"))
    return F.to_date(wall_clock)


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, as a DATE."""
    return day_in_zone(ts, "UTC")


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return F.date_format(utc_day(ts), "yyyy-MM")
