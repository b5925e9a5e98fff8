"""One silver table from everything that delivers the report.

Landed loads, API responses and exported files hold records of the same kind, and one
application may come through several of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.refine import refine
from tierline.schemas import RECORD_FIELDS, SILVER_COLUMNS
from tierline.sources.responses import classify_responses, response_records
from tierline.sources.tables import TableStore

# Feeds in the order in which they win where all times are equal.
FEEDS = ["application_records", "api_responses", "landed_files"]
PLACE = ["feed", "item", "record_index"]


def gather_records(loads: DataFrame, responses: DataFrame, exported: DataFrame) -> DataFrame:
    """The raw records of all feeds, repeats included, each with its feed's number.

    ``exported`` holds the records of files with file_id, record_index and modified_at. A
    response's time is its request's, a file's that of its last change. Landed loads have no
    place of their own: among them, raw text decides.
    """
    answered = response_records(responses, keep=["response_id", "requested_at"])
    parts = [
        loads.select(*RECORD_FIELDS, "_ingestion_timestamp", F.lit(0).alias("feed"),
                     F.lit(None).cast("bigint").alias("item"), F.lit(None).cast("int").alias("record_index")),
        answered.select(*RECORD_FIELDS, F.col("requested_at").alias("_ingestion_timestamp"), F.lit(1).alias("feed"),
                        F.col("response_id").alias("item"), "record_index"),
        exported.select(*RECORD_FIELDS, F.col("modified_at").alias("_ingestion_timestamp"), F.lit(2).alias("feed"),
                        F.col("file_id").alias("item"), "record_index")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def silver_from_feeds(store: TableStore, loads: DataFrame, responses: DataFrame, exported: DataFrame) -> DataFrame:
    """Refine all feeds into the stored silver table, with the ``source`` of each row.

    Responses that can't be used are listed in table ``refused_responses``.
    """
    silver = refine(gather_records(loads, responses, exported), prefer=PLACE)
    source = F.get(F.array(*map(F.lit, FEEDS)), F.col("feed")).alias("source")
    with store.together():
        store.write(classify_responses(responses).where(~F.col("accepted")), "refused_responses")
        return store.write(silver.select(*SILVER_COLUMNS, source), "silver")
