"""Intermediate tables on the shared folder, so that a lost executor costs no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import scratch_path

# A table of up to this many narrow rows may be sent to every task.
SENT_ROWS = 1_000_000


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(stored: DataFrame, rows: int = SENT_ROWS) -> DataFrame:
    """Mark a stored table of a few numbers per row for broadcast if it is small."""
    return F.broadcast(stored) if stored.count() <= rows else stored
