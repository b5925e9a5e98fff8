"""Small generic DataFrame operators the jobs are composed from.

Each is a ``DataFrame -> DataFrame`` function (chain them with
``df.transform``) built only from Spark's own operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tierline.operators.summarize import day_in_zone


def stringify_nested(df: DataFrame) -> DataFrame:
    """Turn every struct, array or map column into JSON text; other columns,
    and nulls, are left as they are."""
    return df.select(*[
        F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name)
        if isinstance(f.dataType, (StructType, ArrayType, MapType)) else F.col(f.name)
        for f in df.schema.fields])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift the fields of struct ``column`` to top level, replacing columns of
    the same name; the struct column itself is dropped."""
    fields = [f.name for f in df.schema[column].dataType.fields]
    kept = [F.col(c) for c in df.columns if c != column and c not in fields]
    return df.select(*kept, *[F.col(column)[f].alias(f) for f in fields])


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None,
                    column: str = "_ingestion_timestamp") -> DataFrame:
    """Add the load time: ``at`` when given (repeatable runs), else the
    query's current time, which is one value for all rows of the query."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, stamp)


def drop_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_day(df: DataFrame, column: str, into: str, zone: str = "UTC") -> DataFrame:
    """Add ``into``: the calendar day of instant ``column`` in ``zone``, as
    'yyyy-MM-dd' text."""
    return df.withColumn(into, F.date_format(day_in_zone(F.col(column), zone), "yyyy-MM-dd"))


def dedup(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """One row per key (nulls equal). Without ``order_by`` any row survives
    (``dropDuplicates``); with it, the first row in that order, picked by a
    ``row_number`` window that Spark pre-limits on the map side."""
    if not order_by:
        return df.dropDuplicates(keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_dedup_rank", rank).where("_dedup_rank = 1").drop("_dedup_rank")


def sum_by(df: DataFrame, by: list[str] | str, value: str, alias: str) -> DataFrame:
    """Sum of non-null ``value`` per group (null when all are null)."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(F.sum(value).alias(alias))


def preview(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` when it must repeat."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Raise ``ValueError`` when ``df`` has no rows; else return it."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df
