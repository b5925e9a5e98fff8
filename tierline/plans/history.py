"""Silver over time: as-of rebuilds, snapshot diffs, incremental merges and
slowly changing history (type 2).

Incremental maintenance keeps a *silver state* table: the silver columns plus
the raw record text the survivor rule compares, partitioned into key buckets
(``key_bucket``). A merge reads only the buckets its new rows touch, picks
survivors among stored and new rows, and replaces just those partitions, in
one commit with the load's number. Because the survivor rule is a total order
that does not depend on arrival, merging loads one at a time, all at once, or
again after a stop gives the same silver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.refine import RAW, keep_survivors, parse_records, refine
from tierline.plans.applications import load_bronze, open_store
from tierline.plans.gold import service_domain_rollup
from tierline.schemas import KEY, RECORD_FIELDS, SILVER_COLUMNS
from tierline.sources.tables import TableStore

STATE_TABLE = "silver_state"
DEFAULT_BUCKETS = 64
# Pending loads merged in one commit, at least, while a backlog is worked off.
BACKLOG_STEP = 200
TRACKED = ["service_domain", "usage_channel", "org_name", "state"]


def key_bucket(buckets: int) -> Column:
    """Stable bucket of the application key (nulls included)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in KEY]), F.lit(buckets)).cast("int")


def as_of(bronze: DataFrame, batch_id: int) -> DataFrame:
    """Silver as it stood after load ``batch_id``: refine the rows of that and
    earlier loads only (the filter reaches the parquet scan)."""
    return refine(bronze.where(F.col("batch_id") <= F.lit(batch_id)))


def _latest_batches(bronze: DataFrame, n: int) -> list[int]:
    rows = bronze.select("batch_id").distinct().orderBy(F.col("batch_id").desc()).limit(n).collect()
    return [r["batch_id"] for r in rows]


def silver_as_of_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Silver rebuilt from loads up to ``batch_id`` (default: the latest load)."""
    bronze = load_bronze(spark, data_dir)
    if batch_id is None:
        batch_id = bronze.agg(F.max("batch_id")).first()[0]
    return as_of(bronze, batch_id)


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Applications and users per service domain before and after, with the change."""
    b = service_domain_rollup(before).select(
        "service_domain", F.col("total_applications").alias("total_before"),
        F.col("unique_users").alias("users_before"))
    a = service_domain_rollup(after).select(
        "service_domain", F.col("total_applications").alias("total_after"),
        F.col("unique_users").alias("users_after"))
    joined = b.join(a, b.service_domain.eqNullSafe(a.service_domain), "full_outer").select(
        F.coalesce(b.service_domain, a.service_domain).alias("service_domain"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in [
            (F.col("total_before"), "total_before"), (F.col("total_after"), "total_after"),
            (F.col("users_before"), "users_before"), (F.col("users_after"), "users_after")]])
    return joined.withColumn("delta", F.col("total_after") - F.col("total_before"))


def gold_snapshot_diff(spark: SparkSession, data_dir: str, before_batch: int | None = None,
                       after_batch: int | None = None) -> DataFrame:
    """Change in applications per service domain between silver after two
    loads (default: the second-latest and the latest load)."""
    bronze = load_bronze(spark, data_dir)
    if before_batch is None or after_batch is None:
        latest = _latest_batches(bronze, 2)
        after_batch = latest[0] if after_batch is None else after_batch
        before_batch = latest[-1] if before_batch is None else before_batch
    return snapshot_diff(as_of(bronze, before_batch), as_of(bronze, after_batch))


# --------------------------------------------------------------------------
# incremental silver


def state_buckets(store: TableStore, wanted: int = DEFAULT_BUCKETS) -> int:
    """Key buckets of the stored silver state, or ``wanted`` for a new one."""
    return store.mark("silver_buckets") or wanted


def merge_into_state(store: TableStore, parsed: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert parsed rows (``parse_records`` output) into the silver state.

    Only partitions of touched buckets are read and rewritten. ``buckets`` sets
    how much a small load rewrites: choose about one bucket per gigabyte of
    silver. It is stored with the table, and only the first merge uses it. Large
    buckets are written by several tasks.
    """
    buckets = state_buckets(store, buckets)
    state_cols = SILVER_COLUMNS + [RAW + f for f in RECORD_FIELDS]
    incoming = parsed.select(*state_cols).withColumn("key_bucket", key_bucket(buckets))
    merged = incoming
    if store.exists(STATE_TABLE):
        touched = [r["key_bucket"] for r in incoming.select("key_bucket").distinct().collect()]
        if not touched:
            return
        stored = store.read(STATE_TABLE).where(F.col("key_bucket").isin(touched))
        merged = stored.select(*incoming.columns).unionByName(incoming)
    survivors = keep_survivors(merged).hint("rebalance", F.col("key_bucket"))
    with store.together(silver_buckets=buckets):
        store.replace_parts(survivors, STATE_TABLE, "key_bucket")


def read_silver_state(store: TableStore) -> DataFrame:
    return store.read(STATE_TABLE).select(*SILVER_COLUMNS)


def applied_batch(store: TableStore) -> int | None:
    """Last load batch whose merge was committed, or None."""
    return store.mark("applied_batch")


def merge_batches(store: TableStore, bronze: DataFrame, batches_per_commit: int = BACKLOG_STEP,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge every load batch not yet applied, in ascending batch_id.

    A commit merges ``batches_per_commit`` batches, and more while they hold fewer rows
    than silver has: as each merge rewrites silver, a long backlog then costs work in
    proportion to its rows. Each commit also records the last applied batch_id, so a
    stopped run resumes at the first unapplied batch, and reapplying a batch changes
    nothing.
    """
    done = applied_batch(store)
    pending_rows = bronze if done is None else bronze.where(F.col("batch_id") > done)
    pending = pending_rows.groupBy("batch_id").agg(F.count("*").alias("n")).orderBy("batch_id").collect()
    while pending:
        stored = store.row_count(STATE_TABLE) if store.exists(STATE_TABLE) else 0
        before = accumulate((r["n"] for r in pending), initial=0)
        size = sum(i < batches_per_commit or n < stored for i, n in zip(range(len(pending)), before))
        chunk, pending = [r["batch_id"] for r in pending[:size]], pending[size:]
        rows = bronze.where(F.col("batch_id").between(chunk[0], chunk[-1]))
        with store.together(applied_batch=chunk[-1]):
            merge_into_state(store, parse_records(rows), buckets)
        store.drop_replaced()
    return read_silver_state(store)


def silver_incremental_merge(spark: SparkSession, data_dir: str, store_root: str | None = None,
                             batches_per_commit: int = BACKLOG_STEP) -> DataFrame:
    """Maintain silver by merging each unapplied load batch; resumable."""
    store = open_store(spark, store_root, "silver_incremental_merge", data_dir)
    return merge_batches(store, load_bronze(spark, data_dir), batches_per_commit)


# --------------------------------------------------------------------------
# type 2 history


def _within_load_order() -> list[Column]:
    """Within one load, the reverse of the survivor order: the survivor is last."""
    return [F.col("updated_on").asc_nulls_first(), F.col("created_on").asc_nulls_first(),
            F.col("_ingestion_timestamp").asc_nulls_first()] + \
        [F.col(RAW + f).desc_nulls_last() for f in RECORD_FIELDS]


def versions(parsed: DataFrame) -> DataFrame:
    """Type 2 versions of the tracked attributes per application key.

    Rows are ordered by load, and within a load by the reverse survivor
    order; a version starts wherever the tracked attributes change. The work
    is split so that no window holds all rows of a busy key:

    1. exact repeats within a load are collapsed (a map-side aggregation);
    2. changes inside a load are found per (key, load), which also yields
       each load's first and last attributes;
    3. changes between loads compare a load's first attributes with the
       previous load's last ones, per key over one row per load;
    4. each version ends where the key's next version starts.
    """
    load = "_ingestion_timestamp"
    cols = KEY + TRACKED + ["created_on", "updated_on", load] + [RAW + f for f in RECORD_FIELDS]
    rows = parsed.select(*cols).dropDuplicates(cols)
    attrs = F.struct(*[F.col(c) for c in TRACKED])
    in_load = Window.partitionBy(*KEY, load).orderBy(*_within_load_order())
    whole_load = in_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.select(
        *KEY, load, attrs.alias("attrs"),
        F.row_number().over(in_load).alias("pos"),
        F.lag(attrs).over(in_load).alias("prev"),
        F.last(attrs).over(whole_load).alias("load_last"))
    inside = ranked.where((F.col("pos") > 1) & ~F.col("prev").eqNullSafe(F.col("attrs"))) \
        .select(*KEY, load, "pos", "attrs")
    by_load = Window.partitionBy(*KEY).orderBy(load)
    firsts = ranked.where("pos = 1").select(
        *KEY, load, "pos", "attrs", F.lag("load_last").over(by_load).alias("prev"))
    across = firsts.where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("attrs"))) \
        .select(*KEY, load, "pos", "attrs")
    starts = inside.unionByName(across)
    next_start = Window.partitionBy(*KEY).orderBy(load, "pos")
    return starts.select(
        *KEY, *[F.col("attrs")[c].alias(c) for c in TRACKED],
        F.col(load).alias("valid_from"),
        F.lead(load).over(next_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the application key between two DataFrames."""
    cond = None
    for k in KEY:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def merge_history(store: TableStore, parsed: DataFrame, table: str = "silver_history") -> DataFrame:
    """Merge new loads into the stored history, closing changed versions.

    The stored current version of each affected key stands in front of the new
    rows (all new loads are later); versions are recomputed for those keys
    only and the unaffected history is kept.
    """
    if not store.exists(table):
        return store.write(versions(parsed), table)
    history = store.read(table)
    current = history.where("is_current").select(
        *KEY, *TRACKED, F.col("valid_from").alias("_ingestion_timestamp"),
        *[F.lit(None).cast("timestamp").alias(c) for c in ("created_on", "updated_on")],
        *[F.lit(None).cast("string").alias(RAW + f) for f in RECORD_FIELDS])
    affected = parsed.select(*KEY).distinct()
    carried = current.join(affected, _same_key(current, affected), "left_semi")
    fresh = versions(carried.unionByName(parsed.select(*carried.columns)))
    kept = history.join(affected, _same_key(history, affected), "left_anti")
    closed = history.join(affected, _same_key(history, affected), "left_semi") \
        .where(~F.col("is_current"))
    # The carried current version reappears in ``fresh`` with its valid_from.
    return store.write(kept.unionByName(closed).unionByName(fresh.select(*history.columns)), table)


def silver_change_history(spark: SparkSession, data_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Type 2 history of each key's service domain, usage channel, org name
    and state, merged load by load into a stored table; loads already merged
    (by load time) are skipped on a rerun."""
    store = open_store(spark, store_root, "silver_change_history", data_dir)
    parsed = parse_records(load_bronze(spark, data_dir))
    table = "silver_history"
    merged_to = store.mark("history_merged_to")
    if merged_to is not None:
        parsed = parsed.where(F.col("_ingestion_timestamp") > F.timestamp_micros(F.lit(merged_to)))
    newest = parsed.agg(F.max(F.unix_micros("_ingestion_timestamp"))).first()[0]
    if newest is not None or not store.exists(table):
        with store.together(history_merged_to=newest):
            merge_history(store, parsed, table)
    return store.read(table)
