"""Toxicity scores from two Kneser-Ney language models.

One model is fitted to toxic documents and one to ordinary ones. Both are
bigram models with absolute discounting, and both back off to the same
continuation counts (after how many different words a word occurs in the whole
corpus). An expression has a probability of its own in each model only where its
counts tell the classes apart by a log-likelihood ratio test; a rare expression,
or one that only reflects a class's share of some language or topic, has the
shared one. A text's score is the difference of its two log-likelihoods,
normalised by its length and mapped to a probability by a logistic curve that is
fitted on labelled documents that neither model has seen.

The counts of each class come from at most ``per_class`` labelled documents of
it, which bounds the models' tables; the continuation counts of the words that the
models keep cover all documents.

Null and empty texts have no evidence and get the score of a difference of 0;
repeated rows are scored one by one. With labels of one class only, nothing can
be told and all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.samples import labelled_sample, remainder
from tierline.llm.text import NOT_WORD, find_words, mix, text_slices
from tierline.session import materialize
from tierline.sources.tables import read_input

PER_CLASS = 20_000
DISCOUNT = 0.75
# Least log-likelihood ratio statistic of an expression that tells the classes apart.
TELLING = 15.0
# Least difference of log-likelihood that counts: a factor of about 2.7.
LEAST_DIFFERENCE = 1.0
# Differences are divided by the number of words to this power; at 1 a few telling
# words would vanish in a long text, at 0 long texts would gather chance ones.
LENGTH_POWER = 0.5
# Words are known by 24 bits of their hash, so that a pair fits in 64 bits.
WORD_BITS = 24
CALIBRATION_FOLDS = 5
# One in so many word pairs is counted to estimate the number of all.
SPARSE = np.uint64(64)
# Different pairs that a task gathers before it passes them on.
PAIRS_AT_ONCE = 1_000_000


class Model(NamedTuple):
    """Log-likelihood differences, toxic less ordinary, by sorted key."""

    pairs: np.ndarray
    pair_values: np.ndarray
    words: np.ndarray
    word_values: np.ndarray


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word with the one before it (0 at a text's start), and text bounds."""
    words = find_words(texts, lower=True, apart=NOT_WORD)
    second = (words.hashes() >> np.uint64(64 - WORD_BITS)).astype(np.int64) | 1
    first = np.concatenate([[0], second[:-1]])[:len(second)]
    heads = words.bounds[:-1]
    first[heads[heads < len(first)]] = 0
    return first, second, words.bounds


def count_pairs(labelled: DataFrame) -> DataFrame:
    """How often two words are adjacent in each class's documents (text, label).

    A pair counts once for each different word before it, as in the lower orders
    of the model; copies of one passage, however many, add nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            first, second, bounds = word_pairs(part.column("text"))
            before = np.where(first > 0, np.concatenate([[0], first[:-1]])[:len(first)], 0)
            pairs = first << WORD_BITS | second
            toxic = np.repeat(part.column("label").to_numpy(zero_copy_only=False) == 1, np.diff(bounds))
            keys = mix(pairs.view(np.uint64)) + (before.view(np.uint64) << np.uint64(1)) + toxic.astype(np.uint64)
            kept = np.unique(keys, return_index=True)[1]
            yield pa.record_batch({"pair": pairs[kept], "before": before[kept], "is_toxic": toxic[kept]})
    found = labelled.select("text", "label").mapInArrow(run, "pair long, before long, is_toxic boolean")
    different = found.groupBy("pair", "before").agg(
        F.max("is_toxic").alias("toxic"), F.max(~F.col("is_toxic")).alias("ordinary"))
    return different.groupBy("pair").agg(F.count_if("toxic").alias("toxic"), F.count_if("ordinary").alias("ordinary"))


def count_continuations(docs: DataFrame, wanted: np.ndarray) -> tuple[DataFrame, int]:
    """After how many different words each ``wanted`` word occurs in documents (text).

    Also estimates the number of different word pairs in all documents: one in ``SPARSE``
    pairs, told by its hash, is counted and stands for the others. With n pairs the error
    is about sqrt(SPARSE / n), under 1% from a million pairs on.
    """
    held = docs.sparkSession.sparkContext.broadcast(np.sort(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for part in text_slices(batches):
            first, second, _ = word_pairs(part.column("text"))
            pairs = first << WORD_BITS | second
            counted = look_up(held.value, np.ones(len(held.value)), second, 0.0) > 0
            seen = np.union1d(seen, pairs[counted | (mix(pairs.view(np.uint64)) % SPARSE == 0)])
            if len(seen) >= PAIRS_AT_ONCE:
                yield pa.record_batch({"pair": seen, "sparse": mix(seen.view(np.uint64)) % SPARSE == 0})
                seen = seen[:0]
        yield pa.record_batch({"pair": seen, "sparse": mix(seen.view(np.uint64)) % SPARSE == 0})
    pairs = docs.select("text").mapInArrow(run, "pair long, sparse boolean").distinct()
    words = materialize(pairs.groupBy((F.col("pair") % (1 << WORD_BITS)).alias("second")).agg(
        F.count("*").alias("types"), F.count_if("sparse").alias("sparse")))
    return words.drop("sparse"), int(SPARSE) * (words.agg(F.sum("sparse")).first()[0] or 0)


def tells(toxic_total: Column, ordinary_total: Column) -> Column:
    """Whether ``toxic`` and ``ordinary`` differ from what the totals predict."""
    both, total = F.col("toxic") + F.col("ordinary"), toxic_total + ordinary_total

    def part(seen: Column, of: Column) -> Column:
        return F.when((seen > 0) & (of > 0), seen * F.log(seen * total / (both * of))).otherwise(0.0)
    return 2 * (part(F.col("toxic"), toxic_total) + part(F.col("ordinary"), ordinary_total)) >= TELLING


def fit(labelled: DataFrame, docs: DataFrame) -> Model:
    """Fit both models to documents (text, label), where label 1 is toxic.

    ``docs`` (text) is the whole corpus, which holds the labelled documents.
    """
    pairs = materialize(count_pairs(labelled).withColumns({
        "first": F.shiftright("pair", WORD_BITS), "second": F.col("pair") % (1 << WORD_BITS)}))
    # A word counts once for each different word before it, so that copies of one
    # passage add nothing.
    words = pairs.groupBy("second").agg(F.count_if(F.col("toxic") > 0).alias("toxic"),
                                        F.count_if(F.col("ordinary") > 0).alias("ordinary"))
    different, *totals = words.agg(F.count("*"), F.sum("toxic"), F.sum("ordinary")).first()
    in_toxic, in_ordinary = (F.lit(n or 1) for n in totals)
    contexts = pairs.groupBy("first").agg(F.sum("toxic").alias("in_toxic"), F.sum("ordinary").alias("in_ordinary"),
                                          F.count("*").alias("followers"))
    telling = words.withColumns({"in_toxic": in_toxic, "in_ordinary": in_ordinary, "followers": F.lit(different)})
    found = [df.where(tells(F.col("in_toxic"), F.col("in_ordinary"))).orderBy(key).toArrow().to_pandas()
             for df, key in ((pairs.join(contexts, "first"), "pair"), (telling, "second"))]
    seconds = np.unique(np.concatenate([df["second"].to_numpy(np.int64) for df in found]))
    continuations, all_types = count_continuations(docs, seconds)
    types = continuations.where(F.col("types") > 0).join(
        F.broadcast(docs.sparkSession.createDataFrame(pa.table({"second": seconds}))), "second").toArrow().to_pandas()
    types = types.set_index("second")["types"]
    all_types = max(all_types, int(types.sum()), 1)

    def difference(df) -> np.ndarray:
        """Logarithm of the ratio of two discounted estimates that back off to one.

        The backoff weight of a context comes from the number of its different followers.
        """
        shared = (DISCOUNT * df["followers"] / (df["in_toxic"] + df["in_ordinary"])
                  * df["second"].map(types).fillna(1) / all_types)
        toxic, ordinary = (np.log((df[name] - DISCOUNT).clip(lower=0) / df[f"in_{name}"].clip(lower=1) + shared)
                           for name in ("toxic", "ordinary"))
        value = (toxic - ordinary).to_numpy(np.float64)
        return np.where(np.abs(value) >= LEAST_DIFFERENCE, value, 0.0)
    return Model(found[0]["pair"].to_numpy(np.int64), difference(found[0]),
                 found[1]["second"].to_numpy(np.int64), difference(found[1]))


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(np.asarray(default, np.float64), len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def difference(model: Model, texts: pa.Array) -> np.ndarray:
    """Length-normalised log-likelihood difference of each text.

    A word that a text repeats counts once, with its mean difference there.
    """
    first, second, bounds = word_pairs(texts)
    values = look_up(model.pairs, model.pair_values, first << WORD_BITS | second,
                     look_up(model.words, model.word_values, second, 0.0))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    different, which = np.unique(owner << WORD_BITS | second, return_inverse=True)
    owner = different >> WORD_BITS
    means = np.bincount(which, values, len(different)) / np.maximum(np.bincount(which, minlength=len(different)), 1)
    lengths = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    return np.bincount(owner, means, len(texts)) / lengths ** LENGTH_POWER


def apply(docs: DataFrame, model: Model, slope: float = 1.0, intercept: float = 0.0,
          logistic: bool = True) -> DataFrame:
    """Replace the texts of ``docs`` by their ``score``."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = difference(held.value, part.column("text"))
            if logistic:
                score = 1 / (1 + np.exp(-np.clip(slope * score + intercept, -500, 500)))
            at = part.schema.get_field_index("text")
            yield pa.RecordBatch.from_arrays(
                [c for i, c in enumerate(part.columns) if i != at] + [pa.array(score)], schema.names)

    schema = T.StructType([f for f in docs.schema.fields if f.name != "text"]
                          + [T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def keep_ordinary(docs: DataFrame, model: Model, slope: float, intercept: float) -> DataFrame:
    """The documents (with a text and any columns) that score below one half."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.schema.get_field_index("text")
            keep = [slope * difference(held.value, part.column("text")) + intercept < 0
                    for part in text_slices([batch.select([text])])]
            yield batch.filter(pa.array(np.concatenate([*keep, np.zeros(0, bool)])))
    return docs.mapInArrow(run, docs.schema)


def calibrate(values: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method.

    The classes weigh as much as they occur (``share`` is the toxic part); a
    small penalty keeps the slope finite when a value parts them cleanly.
    """
    scale = float(values.std()) or 1.0
    x = np.column_stack([values / scale, np.ones(len(values))])
    weight = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max((~toxic).mean(), 1e-9))
    penalty, beta = np.diag([0.01, 1e-6]) * len(values) * 0.01, np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (p - toxic)) + penalty @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, gradient)
        beta = beta - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> dict:
    """Fit and calibrate on labelled documents; the arguments of ``apply``.

    Every fifth document of each class calibrates and the others fit the models. A class
    with fewer documents than that calibrates with those that it was fitted to.
    """
    known = labels.where("toxic is not null")
    chosen = labelled_sample(known, "toxic", per_class)
    # Of equal texts with different labels the toxic one counts.
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(
        F.max_by(F.struct("label", "place"), F.struct("label", "place")).alias("x")).select("text", "x.*"))
    held = F.col("place") % CALIBRATION_FOLDS == 0
    model = fit(labelled.where(~held), docs)
    scored = apply(labelled.select("text", "label", held.alias("held")), model, logistic=False).toArrow().to_pandas()
    classes = [group[group["held"]] if group["held"].any() else group for _, group in scored.groupby("label")]
    if len(classes) < 2:
        return {"model": model, "slope": 0.0, "intercept": -500.0}
    value, toxic = (np.concatenate([group[name] for group in classes]) for name in ("score", "label"))
    share = known.agg(F.avg("toxic")).first()[0]
    slope, intercept = calibrate(value, toxic == 1, share)
    return {"model": model, "slope": slope, "intercept": intercept}


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the fold with remainder 0 is held out."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_input(spark, data_dir, "labels")
    learned = learn(docs, labels.where(remainder(F.col("doc_id"), 5) != 0))
    return apply(docs, **learned).select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
