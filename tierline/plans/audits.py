"""Data-quality audits of the bronze records and silver table.

These reports explain what refinement does to the raw rows: which keys
repeat, which near-identical keys survive separately, which rows cannot
yield a complete silver row, how documents and time texts parse, and how
late or new each load batch is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierline.functions.json_text import is_json_object, parse_json_object
from tierline.functions.text import blank_text, normalize_key_part, trim_spaces
from tierline.functions.timestamps import parse_iso_timestamp, strict_timestamp
from tierline.operators.refine import application_key
from tierline.plans.applications import load_bronze, load_silver, open_store
from tierline.schemas import (APPLICATION_FIELDS, APPLICATION_SCHEMA, KEY, ORG_FIELDS,
                              ORG_SCHEMA, RECORD_FIELDS, SILVER_SCHEMA)

KEY_COLUMNS = ["key_api_key_name", "key_email", "key_application_name"]


def _key_struct():
    return F.struct(*[F.col(c) for c in KEY_COLUMNS])


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application keys held by two or more bronze rows, with how many rows,
    distinct record versions and load batches they span."""
    keyed = application_key(load_bronze(spark, data_dir))
    version = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    return keyed.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct(version).alias("distinct_versions"),
        F.count_distinct("batch_id").alias("batches"),
    ).where("bronze_rows >= 2").select(
        *[F.col(k).alias(o) for k, o in zip(KEY_COLUMNS, KEY)],
        "bronze_rows", "distinct_versions", "batches")


def near_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised keys (Unicode white space stripped, lower case) that cover
    two or more distinct silver keys, with the bronze rows behind them.

    Silver keys are exactly the distinct cleaned keys of bronze, so one
    aggregation over bronze answers both counts.
    """
    keyed = application_key(load_bronze(spark, data_dir))
    norm = {f"norm_{k}": normalize_key_part(F.col(c)) for k, c in zip(KEY, KEY_COLUMNS)}
    return keyed.withColumns(norm).groupBy(*norm).agg(
        F.count_distinct(_key_struct()).alias("silver_keys"),
        F.count(F.lit(1)).alias("bronze_rows"),
    ).where("silver_keys >= 2")


def bad_record_reasons(bronze: DataFrame) -> DataFrame:
    """Add ``reasons``: why a bronze row cannot yield a complete silver row."""
    checks = [
        ("bad_application", ~is_json_object(F.col("application_details"))),
        ("bad_created_on", parse_iso_timestamp(F.col("created_on")).isNull()),
        ("bad_org", ~is_json_object(F.col("org"))),
        ("missing_email", F.coalesce(trim_spaces(F.col("email")) == "", F.lit(True))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return bronze.withColumn("reasons", reasons)


def quarantine_bad_records(spark: SparkSession, data_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Bronze rows with at least one reason, stored in their own table.

    Silver is unaffected: quarantine is a side report, rows keep flowing.
    """
    store = open_store(spark, store_root, "quarantine_bad_records", data_dir)
    cols = ["api_key_name", "email", "org", "application_details", "created_on",
            "updated_on", "batch_id"]
    flagged = bad_record_reasons(load_bronze(spark, data_dir)).where(F.size("reasons") > 0)
    return store.write(flagged.select(*cols, "reasons"), "quarantine_records")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver column: rows, nulls, distinct non-null values, and for text
    columns the blank values ('' or only spaces).

    The table is unpivoted to (column, value) pairs, so the distinct counts
    of all 24 columns are one aggregation shuffled on (column, value).
    """
    silver = load_silver(spark, data_dir)
    text_cols = {f.name for f in SILVER_SCHEMA.fields if isinstance(f.dataType, StringType)}
    as_text = silver.select(*[
        F.col(f.name).cast("string").alias(f.name) for f in SILVER_SCHEMA.fields])
    long = as_text.unpivot([], [f.name for f in SILVER_SCHEMA.fields], "column_name", "value")
    is_text = F.col("column_name").isin(*sorted(text_cols))
    profile = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_distinct("value").alias("distinct_count"),
        F.count_if(blank_text(F.col("value"))).alias("blanks"),
    )
    return profile.select(
        "column_name", "row_count", "null_count", "distinct_count",
        F.when(is_text, F.col("blanks")).cast("bigint").alias("blank_count"))


def lateness_by_batch(bronze: DataFrame, threshold_days: float = 7) -> DataFrame:
    """Per load batch of ``bronze`` (batch or stream): rows, rows landed more
    than ``threshold_days`` after their parsed creation time, and the greatest
    lateness in hours (null when no row has a creation time)."""
    lateness = (F.unix_micros("_ingestion_timestamp")
                - F.unix_micros(parse_iso_timestamp(F.col("created_on"))))
    limit = F.lit(int(threshold_days * 86_400_000_000))
    return bronze.withColumn("lateness", lateness).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lateness") > limit).alias("late_rows"),
        (F.max("lateness") / F.lit(3_600_000_000.0)).alias("max_lateness_hours"))


def late_record_report(spark: SparkSession, data_dir: str, threshold_days: float = 7) -> DataFrame:
    """Per load batch: rows, rows landed more than ``threshold_days`` after
    creation, and the greatest lateness in hours."""
    return lateness_by_batch(load_bronze(spark, data_dir), threshold_days)


def ingestion_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: load time, rows, distinct keys, and keys first seen in it.

    A key's first batch is its smallest batch_id (one aggregation by key);
    new keys per batch are counted from that and joined to the batch stats.
    """
    keyed = application_key(load_bronze(spark, data_dir))
    batches = keyed.groupBy("batch_id").agg(
        F.max("_ingestion_timestamp").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(_key_struct()).alias("distinct_keys"))
    first = keyed.groupBy(*KEY_COLUMNS).agg(F.min("batch_id").alias("batch_id")) \
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys"))
    return batches.join(first, "batch_id", "left").select(
        "batch_id", "loaded_at", "rows", "distinct_keys",
        F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"))


def parse_org_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct organization JSON text and its twelve typed fields."""
    texts = load_bronze(spark, data_dir).where(F.col("org").isNotNull()).select("org").distinct()
    parsed = parse_json_object(F.col("org"), ORG_SCHEMA)
    return texts.select("org", *[parsed[f].alias(f) for f in ORG_FIELDS])


def parse_application_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct application details JSON text and its four fields."""
    texts = load_bronze(spark, data_dir).where(F.col("application_details").isNotNull()) \
        .select("application_details").distinct()
    parsed = parse_json_object(F.col("application_details"), APPLICATION_SCHEMA)
    return texts.select("application_details", *[parsed[f].alias(f) for f in APPLICATION_FIELDS])


def timestamp_parse_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each distinct creation or update time text, how it parses as a UTC
    instant, and how often it occurs in both columns together.

    ``strict=True`` fails the query when any text does not parse.
    """
    bronze = load_bronze(spark, data_dir)
    texts = bronze.select(F.col("created_on").alias("raw_text")).unionAll(
        bronze.select(F.col("updated_on").alias("raw_text"))).where(F.col("raw_text").isNotNull())
    counted = texts.groupBy("raw_text").agg(F.count(F.lit(1)).alias("occurrences"))
    parsed = parse_iso_timestamp(F.col("raw_text"))
    if strict:
        parsed = strict_timestamp(F.col("raw_text"), parsed)
    return counted.select("raw_text", parsed.alias("parsed"),
                          parsed.isNotNull().alias("parsed_ok"), "occurrences")


def _array_like(text):
    return F.regexp_like(text, F.lit(r"^\s*\["))


def detail_fields_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed participation and plugin fields per silver key.

    * hackathon: a JSON array of {event, rank} gives the events, their count
      and the best (smallest) rank; plain text such as 'NA' gives none.
    * assessment (parikshan): a JSON object gives status and score; a bare
      JSON boolean gives only whether an application exists.
    * plugins: a JSON array of {name, version} gives names and count.
    Every row also says whether each raw field was readable JSON.
    """
    silver = load_silver(spark, data_dir)
    hack_text, assess_text, plug_text = (F.col("hackathon_details"),
                                         F.col("parikshan_application"),
                                         F.col("plugin_details"))
    hackathons = F.when(_array_like(hack_text), F.from_json(
        hack_text, "array<struct<event:string,rank:int>>"))
    assessment = parse_json_object(assess_text, "struct<status:string,score:double>")
    assess_flag = F.when(F.lower(F.trim(assess_text)).isin("true", "false"),
                         F.lower(F.trim(assess_text)) == "true")
    plugins = F.when(_array_like(plug_text), F.from_json(
        plug_text, "array<struct<name:string,version:string>>"))
    return silver.select(
        *KEY,
        hackathons.isNotNull().alias("hackathon_parsed"),
        F.coalesce(F.size(hackathons), F.lit(0)).alias("hackathon_events"),
        F.transform(hackathons, lambda h: h["event"]).alias("hackathon_event_names"),
        F.array_min(F.transform(hackathons, lambda h: h["rank"])).alias("hackathon_best_rank"),
        F.coalesce(assessment["status"].isNotNull() | assessment["score"].isNotNull(),
                   assess_flag).alias("assessment_applied"),
        assessment["status"].alias("assessment_status"),
        assessment["score"].alias("assessment_score"),
        F.coalesce(F.size(plugins), F.lit(0)).alias("plugin_count"),
        F.transform(plugins, lambda p: p["name"]).alias("plugin_names"),
    )
