"""Bounded samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` document ids of every label, those with the smallest hashes.

    An id with several labels takes the greatest one. The result holds ``doc_id``,
    ``label`` and ``place`` (from 1 in each label) and is small: per_class rows for each
    label. Only hashes up to a bound that follows from a label's number of ids are ranked,
    so no task sorts all ids of a label.
    """
    known = (labels.select("doc_id", F.col(label).alias("label")).dropna()
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    # Ten standard deviations more than needed, so that the bound leaves enough ids.
    enough = per_class + 10 * per_class ** 0.5 + 100
    bounds = known.groupBy("label").agg((F.lit(enough) / F.count("*")).alias("bound"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    order = Window.partitionBy("label").orderBy("share", "doc_id")
    return (known.withColumn("share", share).join(bounds, "label").where(F.col("share") <= F.col("bound"))
            .withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= per_class).select("doc_id", "label", "place"))
