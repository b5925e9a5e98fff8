"""Join documents whose sets of word n-grams are nearly the same, and group them.

Two sets link when their Jaccard similarity reaches a threshold. Comparing all
pairs is avoided by filters under several global token orders; two sets that
link must pass each of them, and each candidate pair is tested by both:

1. Order by hash. The first tokens of both sets (their prefixes, a little longer
   than needed) must share several tokens. So a document most of whose prefix
   occurs nowhere else has no partner; usually that is all but the copies.
2. Order by frequency among the rest, rarest first. The sets must share a token
   in their prefixes, and its rank in either set limits how much they can share.

The pairs left are verified on the whole sets. Only groups are wanted, so the
work on a large group of copies stays linear: equal sets are one node, nodes are
first compared with the most typical node for each shared token, and after that
only pairs whose groups still differ are compared. No link between different
groups is lost.

Documents without words link with nothing and form their own group, and so do
null texts. Rows that repeat an id are compared as separate texts. Hashes
have 64 bits; equal sets must agree in hash and size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.storage import sent_if_small, store
from tierline.llm.text import find_words, mix, shingles, text_slices
from tierline.sources.tables import read_input

WORDS = 4
PERCENT = 85
# Tokens that two linked prefixes must share, in percent of the set.
SHARED_PERCENT = 5


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Tokens that sets of these sizes must share to link."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def token_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in rising order, and text bounds."""
    found = find_words(texts, lower=True)
    tokens, owner = shingles(found.hashes(), found.bounds, words)
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new].view(np.int64), np.searchsorted(owner[new], np.arange(len(texts) + 1))


def node_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens.view(np.uint64) ^ np.uint64(0x5BD1E995)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def slices_of(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Lists of ``lengths`` values from each of ``starts``."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[at]))


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, node and hash-order prefix of every document (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            tokens, bounds = token_sets(part.column("text"), words)
            sizes = np.diff(bounds)
            prefix = sizes + (-sizes * percent // 100) + -(-sizes * SHARED_PERCENT // 100)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(node_hashes(tokens, bounds)),
                 slices_of(tokens, bounds[:-1], prefix)], schema.names)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("size", T.LongType()), T.StructField("node", T.LongType()),
                           T.StructField("prefix", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def sets_of(docs: DataFrame, words: int) -> DataFrame:
    """The whole set of each document (node, text): node, size, tokens.

    Documents that repeat an id may come with the node of another text; those
    are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            tokens, bounds = token_sets(part.column("text"), words)
            own = node_hashes(tokens, bounds) == part.column("node").to_numpy()
            starts, sizes = bounds[:-1][own], np.diff(bounds)[own]
            yield pa.record_batch({"node": part.column("node").filter(pa.array(own)), "size": sizes,
                                   "tokens": slices_of(tokens, starts, sizes)})
    return docs.select("node", "text").mapInArrow(run, "node long, size long, tokens array<long>")


def with_partners(sketches: DataFrame, percent: int) -> DataFrame:
    """Nodes that pass the first filter, each with one document to read its set from.

    A token that occurs once names its only node, so counting the tokens that a
    node shares with no other needs no join.
    """
    nodes = sketches.where("size > 0").groupBy("node", "size").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    tokens = sketches.select("node", "size", F.explode("prefix").alias("token"))
    alone = (tokens.groupBy("token").agg(F.min("node").alias("node"), F.max("node").alias("other"))
             .where("node = other").groupBy("node").agg(F.count("*").alias("alone")))
    size = F.col("size")
    prefix = size - F.ceil(size * percent / 100 - 1e-9) + F.ceil(size * SHARED_PERCENT / 100 - 1e-9)
    needed = F.ceil(F.ceil(size * percent / 100 - 1e-9) * SHARED_PERCENT / 100 - 1e-9)
    return (nodes.join(alone, "node", "left")
            .where(prefix - F.coalesce("alone", F.lit(0)) >= needed).select("node", "doc_id"))


def rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Shared tokens among each node's rarest: token, node, size, rank, own.

    ``own`` counts the tokens that no other node has; they come first in the
    order by frequency and can't be shared, so they only shift the ranks.
    """
    tokens = sets.select("node", "size", F.explode("tokens").alias("token"))
    often = tokens.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1")
    ordered = tokens.join(often, "token").groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("nodes", "token"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    longest = F.col("size") - F.ceil(F.col("size") * percent / 100 - 1e-9) + 1
    first = F.slice("shared", 1, F.greatest(longest - own, F.lit(0)).cast("int"))
    return (ordered.select("node", "size", own.alias("own"), F.posexplode(first))
            .select(F.col("col.token").alias("token"), "node", "size", (F.col("own") + F.col("pos")).alias("rank"), "own"))


def can_link(a: str, b: str, percent: int) -> Column:
    """Whether rows of one token in two nodes leave room for a link."""
    overlap = least_overlap(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)
    return ((F.col(f"{a}.size") - F.col(f"{a}.rank") >= overlap)
            & (F.col(f"{b}.size") - F.col(f"{b}.rank") >= overlap))


def passes_hash_order(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets (size, tokens by rising hash) share enough tokens of their prefixes.

    The prefixes hold, besides what two linked sets may differ in, ``SHARED_PERCENT`` of the
    set; so many tokens of the smaller one must then be common.
    """
    def part(size: Column, of: int) -> Column:
        return F.ceil(size * of / 100 - 1e-9)

    def prefix(s: Column) -> Column:
        length = s["size"] - part(s["size"], percent) + part(s["size"], SHARED_PERCENT)
        return F.slice(s["tokens"], 1, length.cast("int"))
    return F.size(F.array_intersect(prefix(a), prefix(b))) >= part(F.least(a["size"], b["size"]), SHARED_PERCENT)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold.

    Pairs come from the order by frequency; those that fail the order by hash are
    dropped before their whole sets are compared.
    """
    left, right = (sets.select(F.col("node").alias(name), F.struct("size", "tokens").alias(f"set_{name}"))
                   for name in ("a", "b"))
    a, b = F.col("set_a"), F.col("set_b")
    shared = F.size(F.array_intersect(a["tokens"], b["tokens"]))
    return (pairs.distinct().join(left, "a").join(right, "b").where(passes_hash_order(a, b, percent))
            .where(shared * (100 + percent) >= percent * (a["size"] + b["size"])).select("a", "b"))


def groups_of(links: DataFrame) -> DataFrame:
    """Connected nodes: node and the smallest node of its group.

    Every round takes the smallest label around each node and then that label's
    own label, so long chains shrink quickly.
    """
    both = store(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    labels = store(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = store(step.join(jump, "label", "left").select(
            "node", "old", F.least("label", "next").alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels


def find_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that links lead to, itself included.
    """
    sketches = store(sketch(docs, words, percent), "sketches")
    chosen = sent_if_small(store(with_partners(sketches, percent), "nodes"))
    chosen = chosen.withColumnRenamed("doc_id", "read_from")
    read = docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("read_from")))
    sets = store(sets_of(read, words).dropDuplicates(["node"]), "sets")
    rows = store(rare_prefixes(sets, percent), "prefixes")

    typical = rows.groupBy("token").agg(F.min(F.struct("own", "node", "size", "rank")).alias("t"))
    typical = typical.select("token", "t.node", "t.size", "t.rank")
    stars = rows.alias("a").join(typical.alias("b"), "token").where("a.node != b.node").where(can_link("a", "b", percent))
    links = store(verify(stars.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), sets, percent), "stars")

    grouped = store(rows.join(groups_of(links), "node", "left").withColumn(
        "label", F.coalesce("label", "node")), "grouped")
    mixed = grouped.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                         F.min(F.struct("own", "node", "label"))["label"].alias("main")).where("low != high")
    open_rows = store(grouped.join(mixed.select("token", "main"), "token"), "open")
    rest = (open_rows.where("label != main").alias("a").join(open_rows.alias("b"), "token")
            .where("a.label != b.label and (b.label = b.main or a.node < b.node)").where(can_link("a", "b", percent)))
    more = verify(rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), sets, percent)
    labels = groups_of(links.union(more))

    members = sketches.select("doc_id", "size", "node")
    by_node = members.where("size > 0").groupBy("node", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    by_node = by_node.join(labels, "node", "left")
    smallest = by_node.where("label is not null").groupBy("label").agg(F.min("first").alias("smallest"))
    found = store(by_node.where("copies > 1 or label is not null").join(smallest, "label", "left").select(
        "node", "size", F.coalesce("smallest", "first").alias("component_id")), "components")
    return members.join(found, ["node", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Drop all but the smallest id of each group; rows that repeat it all but one.

    Rows with a null id are kept, as none of them can be told from the others.
    """
    groups = find_groups(docs, words, percent)
    extra = store(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    left = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    repeated = store(left.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 and doc_id is not null")
                     .select("doc_id"), "repeated")
    once = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-equal sets of four-word runs."""
    return find_groups(read_input(spark, data_dir, "documents"))
