"""Connected components of an edge list, computed with DataFrame joins.

Nodes are ``(kind, value)`` pairs so that, for example, an email and an
organization with the same text stay different nodes. Relations such as
"two names share a GST number" are expressed as a bipartite graph
(name -- gst) instead of all pairs of names, so no group ever emits pairs.

The algorithm is iterated min-label propagation: every node starts with its
own seed label (or null for helper nodes that must not name a component),
and each round every node takes the smallest label among itself and its
neighbours. Rounds end when no label changes; each round's labels are
checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor only repeats the current round. A hub node's edges are spread
by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame,
                         seed_kind: str | None = None) -> DataFrame:
    """Label every node with the smallest seed label of its component.

    ``nodes``: columns ``kind``, ``value``, ``seed`` (the node's own label, or
    null when the node should not supply a label).
    ``edges``: columns ``src_kind``, ``src_value``, ``dst_kind``, ``dst_value``;
    direction is ignored.
    ``seed_kind``: when every seed is the value of a node of this kind, each
    round also jumps to the label of the node a label names (pointer
    jumping), so long chains converge in far fewer rounds.

    Returns ``kind``, ``value``, ``label``.
    """
    both = materialize(edges.select("src_kind", "src_value", "dst_kind", "dst_value").unionByName(
        edges.select(F.col("dst_kind").alias("src_kind"), F.col("dst_value").alias("src_value"),
                     F.col("src_kind").alias("dst_kind"), F.col("src_value").alias("dst_value"))
    ).distinct())
    labels = materialize(nodes.select("kind", "value", F.col("seed").alias("label"))
                         .groupBy("kind", "value").agg(F.min("label").alias("label")))

    while True:
        reached = both.join(labels, (both.src_kind == labels.kind) & (both.src_value == labels.value)) \
            .where(F.col("label").isNotNull()) \
            .select(F.col("dst_kind").alias("kind"), F.col("dst_value").alias("value"), "label")
        # Each node's previous label rides along, so the change test below is
        # a scan of the stored round, not another join.
        updated = labels.withColumn("old", F.col("label")).unionByName(
            reached.withColumn("old", F.lit(None).cast("string"))) \
            .groupBy("kind", "value").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        if seed_kind is not None:
            named = updated.where(F.col("kind") == seed_kind).select(
                F.col("value").alias("via"), F.col("label").alias("jump"))
            updated = updated.join(named, updated.label == named.via, "left").select(
                "kind", "value", F.least("label", "jump").alias("label"), "old")
        updated = materialize(updated)
        changed = updated.where(~F.col("label").eqNullSafe(F.col("old"))).limit(1).count()
        labels = updated.drop("old")
        if changed == 0:
            return labels
