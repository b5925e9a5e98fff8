"""The five gold tables kept current from the bronze stream.

Each micro-batch is merged into silver by key. Where that changes a key's row, the old row
is taken back from its groups and the new one added. Distinct counts stay exact through a
table of how many silver rows of a group hold a value: a value counts while that number is
above zero. Only touched parts of that table are rewritten, and no group is read as a whole.

Silver, the values, the gold tables and the micro-batch's number change in one commit, so
all tables describe the same silver, and a micro-batch that comes again is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.refine import parse_records
from tierline.plans.gold import build_gold, stack_gold
from tierline.plans.gold_changes import GROUP, has_extra, memberships, same_group, store_groups
from tierline.plans.history import STATE_TABLE, key_bucket, merge_into_state, read_silver_state, state_buckets
from tierline.schemas import GOLD_TABLES, KEY, SILVER_COLUMNS
from tierline.session import materialize
from tierline.sources.tables import TableStore
from tierline.streaming.jobs import StreamJob, read_stream, run_job

VALUES_TABLE = "group_values"
# Parts of the value table; a micro-batch rewrites those that its values fall into.
VALUE_PARTS = 64


def stored_rows(store: TableStore, keys: DataFrame, buckets: list[int]) -> DataFrame:
    """The silver rows of ``keys`` as now stored; only the key buckets listed are read."""
    state = store.read(STATE_TABLE)
    same = [state[k].eqNullSafe(keys[k]) for k in KEY]
    return state.where(F.col("key_bucket").isin(buckets)).join(keys, same, "left_semi").select(*SILVER_COLUMNS)


def value_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many more silver rows of a group hold a value: GROUP, measure, value, n, part.

    Every row has one entry for its user, null included, so these also add up to the
    group's applications.
    """
    signed = memberships(after).withColumn("n", F.lit(1)).unionByName(memberships(before).withColumn("n", F.lit(-1)))
    values = F.array(F.struct(F.lit("user").alias("measure"), F.col("email").alias("value")),
                     F.when(has_extra(F.col("summary")), F.struct(F.lit("extra").alias("measure"), F.col("extra").alias("value"))))
    entry = [*GROUP, "measure", "value"]
    changes = signed.select(*GROUP, "n", F.explode(F.array_compact(values)).alias("v")).select(*GROUP, "v.*", "n") \
        .groupBy(*entry).agg(F.sum("n").alias("n")).where("n <> 0")
    return changes.withColumn("part", F.pmod(F.xxhash64(*entry), F.lit(VALUE_PARTS)).cast("int"))


def update_values(store: TableStore, changes: DataFrame) -> DataFrame:
    """Add changes to the value table; returns by how much each group's figures change."""
    entry = [*GROUP, "measure", "value", "part"]
    both = changes.select(*entry, F.lit(0).cast("bigint").alias("old"), F.col("n").alias("change"))
    if store.exists(VALUES_TABLE):
        parts = [r["part"] for r in changes.select("part").distinct().collect()]
        stored = store.read(VALUES_TABLE).where(F.col("part").isin(parts))
        both = both.unionByName(stored.select(*entry, F.col("n").alias("old"), F.lit(0).cast("bigint").alias("change")))
    # Values that no row holds any more stay with a zero, so that their part is rewritten.
    merged = materialize(both.groupBy(*entry).agg(F.sum("old").alias("old"), F.sum("change").alias("change")))
    store.replace_parts(merged.select(*entry, (F.col("old") + F.col("change")).alias("n"))
                        .hint("rebalance", F.col("part")), VALUES_TABLE, "part")
    held_after, held_before = (F.col("old") + F.col("change") > 0).cast("int"), (F.col("old") > 0).cast("int")
    appears = F.when(F.col("value").isNotNull(), held_after - held_before).otherwise(0)
    is_user = F.col("measure") == "user"
    return merged.where("change <> 0").groupBy(*GROUP).agg(
        F.sum(F.when(is_user, F.col("change")).otherwise(0)).alias("applications"),
        F.sum(F.when(is_user, appears).otherwise(0)).alias("users"),
        F.sum(F.when(is_user, 0).otherwise(appears)).alias("extras"))


def read_gold(store: TableStore) -> DataFrame:
    return stack_gold({name: store.read(table) for name, (table, _, _) in GOLD_TABLES.items()})


def update_gold(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of bronze rows into silver and all gold tables."""
    applied = store.mark("micro_batch")
    if applied is not None and batch_id <= applied:
        return
    parsed = parse_records(batch)
    keys = materialize(parsed.select(*KEY).distinct().withColumn("key_bucket", key_bucket(state_buckets(store))))
    buckets = [r["key_bucket"] for r in keys.select("key_bucket").distinct().collect()]
    with store.together(micro_batch=batch_id):
        if not store.exists(STATE_TABLE):
            merge_into_state(store, parsed.limit(0))
            for name, rows in build_gold(read_silver_state(store)).items():
                store.write(rows, GOLD_TABLES[name][0])
        # This keeps reading the rows as they were before the merge.
        before = stored_rows(store, keys, buckets)
        merge_into_state(store, parsed)
        change = update_values(store, materialize(value_changes(before, stored_rows(store, keys, buckets))))
        gold = read_gold(store)

        def total(measure: str, added: str):
            return F.coalesce(gold[measure], F.lit(0)) + F.col(added)
        store_groups(store, materialize(change.join(gold, same_group(change, gold), "left").select(
            change["summary"], change["group_value"], total("total_applications", "applications").alias("total_applications"),
            total("unique_users", "users").alias("unique_users"),
            F.when(has_extra(change["summary"]), total("extra_measure", "extras")).alias("extra_measure"))))
    store.drop_replaced()


def streaming_gold_publish(spark: SparkSession, data_dir: str, trigger_once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """All five gold tables after every bronze row that has arrived so far."""
    job = StreamJob(spark, "gold_publish", data_dir)
    bronze = read_stream(spark, data_dir, "application_records", max_files_per_trigger)
    run_job(bronze.writeStream.foreachBatch(lambda batch, batch_id: update_gold(job.store, batch, batch_id)),
            job, trigger_once)
    return read_gold(job.store)
