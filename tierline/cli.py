"""Command-line entry points.

``python -m tierline.cli trips-preview --catalog C --schema S [--rows 5]``
shows a few trips from table ``trips`` of schema ``S`` in catalog ``C``.
When ``C`` is not a catalog of the session it is taken as a folder that
holds one folder per schema, each holding the tables as parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tierline.schemas import TRIP_COLUMNS
from tierline.session import build_session
from tierline.sources.tables import read_input, read_table


def trips_table(spark: SparkSession, catalog: str, schema: str) -> DataFrame:
    """The trips table of ``catalog``.``schema``."""
    known = {c.name for c in spark.catalog.listCatalogs()}
    if catalog in known or spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        return read_table(spark, "trips", catalog, schema)
    return read_input(spark, f"{catalog.rstrip('/')}/{schema}", "trips")


def preview_trips(spark: SparkSession, catalog: str, schema: str, rows: int = 5) -> DataFrame:
    """Any ``rows`` trips; the limit reaches the scan, so only a few rows are read."""
    return trips_table(spark, catalog, schema).select(*TRIP_COLUMNS).limit(rows)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tierline")
    sub = p.add_subparsers(dest="command", required=True)
    preview = sub.add_parser("trips-preview", help="show a few trips")
    preview.add_argument("--catalog", required=True)
    preview.add_argument("--schema", required=True)
    preview.add_argument("--rows", type=int, default=5)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    args = parser().parse_args(argv)
    spark = spark or build_session("tierline-cli")
    shown = preview_trips(spark, args.catalog, args.schema, args.rows)
    shown.show(args.rows, truncate=False)
    return shown


if __name__ == "__main__":
    main(sys.argv[1:])
