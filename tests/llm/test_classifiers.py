"""Held-out accuracy of the small classifiers, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tierline.llm import language, toxicity
from tierline.llm.samples import labelled_sample


def test_language_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(docs, "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(held) > 100 and sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_odd_texts(spark):
    train = spark.createDataFrame([(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"),
                                   (3, None, "en"), (4, "x", None)], "doc_id long, text string, lang string")
    model = language.fit(train)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 .,"), (4, "THE GARDEN"), (5, "und das"), (5, "und das")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.lang_pred) for r in language.identify(docs, *model).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    unlearned = language.fit(train.limit(0))
    assert {r.lang_pred for r in language.identify(docs, *unlearned).collect()} == {"und"}
    assert language.identify(docs.limit(0), *model).count() == 0


def test_toxicity_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in held if r.toxic]
    assert sum(r.predicted for r in toxic) > 0.9 * len(toxic)
    assert sum(r.predicted for r in held if not r.toxic) <= 0.005 * len(held)


def test_toxicity_odd_rows(spark):
    """Made-up texts in which one word marks the toxic ones."""
    words = [f"word{i}" for i in range(50)]
    texts = [(i, " ".join(words[(i * k) % 50] + (" nasty" if i % 3 == 0 and k % 9 == 0 else "") for k in range(1, 40)))
             for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    learned = toxicity.learn(docs, labels.union(labels.limit(5)))
    odd = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "a nasty nasty word1", 3), (4, "word1 word2", 4)],
                                "doc_id long, text string, score int")
    kept = toxicity.keep_ordinary(odd, **learned)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4] and kept.columns == odd.columns
    one_class = toxicity.learn(docs, labels.where("toxic = 0"))
    assert {r.score < 0.01 for r in toxicity.apply(odd.select("doc_id", "text"), **one_class).collect()} == {True}
    assert toxicity.apply(odd.select("doc_id", "text").limit(0), **learned).count() == 0


def test_sample_is_bounded(spark):
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 4).alias("kind"))
    counts = labelled_sample(labels, "kind", 20).groupBy("label").count().collect()
    assert [r["count"] for r in counts] == [20] * 4


def test_continuations_cover_all_documents(spark):
    """Made-up texts without labels count for the backoff that both models share."""
    labelled = spark.createDataFrame(
        [(f"n{i} vile n{i + 1}" if i % 2 else f"n{i} kind n{i + 1}", i % 2) for i in range(200)], "text string, label int")
    others = spark.createDataFrame([(f"m{i} vile" if i % 3 else None,) for i in range(900)], "text string")
    texts = pa.array(["a b a b", "c b", "c b"], pa.large_string())
    wanted = np.unique(toxicity.word_pairs(texts)[1])
    counts, _ = toxicity.count_continuations(spark.createDataFrame(pa.table({"text": texts.cast(pa.string())})), wanted)
    assert sorted(r.types for r in counts.collect()) == [1, 2, 2]
    _, pairs = toxicity.count_continuations(spark.range(200_000).selectExpr("concat('a', id, ' b', id) as text"), wanted)
    assert abs(pairs / 400_000 - 1) < 0.06
    few, many = (toxicity.fit(labelled, docs) for docs in (labelled, labelled.select("text").union(others)))
    assert (few.words == many.words).all() and len(few.words)
    assert not np.allclose(few.word_values, many.word_values)


def test_ten_toxic_labels_give_a_working_model(spark):
    """Made-up texts in which one word marks the few toxic ones."""
    texts = [(i, f"n{i} the n{i * 7 % 400} of n{i * 3 % 400}" + (" vile man vile dog" if i % 40 == 0 else " good"))
             for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 40 == 0).cast("int").alias("toxic"))
    for few in (labels, labels.where("toxic = 0 or doc_id < 100")):
        scores = {r.doc_id: r.score for r in toxicity.apply(docs, **toxicity.learn(docs, few)).collect()}
        assert all((scores[i] >= 0.5) == (i % 40 == 0) for i in scores)
