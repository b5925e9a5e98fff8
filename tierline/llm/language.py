"""Language identification: multinomial naive Bayes on hashed character n-grams.

A sample of labelled documents (at most ``per_language`` of each language) is
counted in Spark tasks; the matrix of log probabilities, one row per language
and one column per bucket, is broadcast, and each task scores its texts in
batches: the log probabilities of a text's n-grams are looked up and summed per
text, so only the n-grams that occur are touched.

A text that is null or has no letter is ``und`` with score 0, as is every text
when nothing could be learned. Ties go to the language that sorts first.
Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.samples import labelled_sample, remainder
from tierline.llm.text import text_slices
from tierline.sources.tables import read_input

UNKNOWN = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
PER_LANGUAGE = 5_000
SMOOTHING = 0.1
MULTIPLIER = np.uint32(0x9E3779B1)


def grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of the n-gram that ends at each character, for each order.

    Each text has a space on both sides. Also returns where the texts begin.
    """
    joined = " " + "  ".join(texts.to_pylist()) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
    starts = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 2)
    starts = np.concatenate([[0], starts[:-1]])
    hashed, out = np.zeros(len(codes), np.uint32), []
    for order in range(1, max(ORDERS) + 1):
        hashed[order - 1:] = (hashed[order - 1:] + codes[:len(codes) - order + 1]) * MULTIPLIER
        if order in ORDERS:
            out.append((hashed ^ np.uint32(order)) * MULTIPLIER >> np.uint32(32 - BUCKET_BITS))
    return out, starts


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each bucket occurs in each language's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            languages = part.column("label").to_pylist()
            for language in set(languages):
                own = part.column("text").filter(pa.array([x == language for x in languages]))
                total = counts.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in grams(own)[0]:
                    total += np.bincount(buckets, minlength=len(total))
        for language, total in counts.items():
            found = np.flatnonzero(total)
            yield pa.record_batch({"label": pa.array([language] * len(found), pa.string()),
                                   "bucket": found, "n": total[found]})
    found = labelled.select("label", "text").mapInArrow(run, "label string, bucket long, n long")
    return found.groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn from documents (doc_id, text, lang); languages and log probabilities."""
    chosen = labelled_sample(docs.where("text is not null"), "lang", per_language)
    labelled = docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    counts = count_grams(labelled).toArrow().to_pandas()
    languages = sorted(counts["label"].unique())
    table = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    rows = np.searchsorted(languages, counts["label"]) if languages else []
    table[rows, counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the ids of ``docs`` (doc_id, text)."""
    model = docs.sparkSession.sparkContext.broadcast((languages, log_probabilities))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        names = pa.array([*names, UNKNOWN], pa.string())
        for part in text_slices(batches):
            sums = np.zeros((len(table), part.num_rows))
            if len(table):
                orders, starts = grams(part.column("text"))
                for buckets in orders:
                    for language, row in enumerate(table):
                        sums[language] += np.add.reduceat(row[buckets], starts, dtype=np.float64)
            known = part.column("has_letter").to_numpy(zero_copy_only=False) & (len(table) > 0)
            best = sums.argmax(axis=0) if len(table) else np.zeros(part.num_rows, np.int64)
            weights = np.exp(sums - sums.max(axis=0, initial=-np.inf)).sum(axis=0)
            score = np.where(known, 1 / np.maximum(weights, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), names.take(pa.array(np.where(known, best, len(table)))),
                 pa.array(score)], schema.names)

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", F.lower("text").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
                       ).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; the fold with remainder 2 is held out."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(remainder(F.col("doc_id"), 4) != 2))
    return identify(docs, *model).select(
        "doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
