"""Statistical models fitted with Spark aggregations.

* ``linear_fit``: ordinary least squares with two features, from one pass of
  numerically stable population (co)variances; the 2x2 normal equations are
  solved with column expressions, so the fit itself is a one-row DataFrame.
* ``robust_scores``: per-group median/MAD z-scores (approximate quantiles).
* ``text_classifier``: multinomial naive Bayes on hashed token counts
  (Spark ML), with a model of fixed size; ``cross_validate`` measures it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_fit(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """OLS fit ``y ~ intercept + b1*x1 + b2*x2``.

    Returns one row: rows, intercept, b1, b2, r2 (explained over total
    variance). Slopes solve Cov(X) b = Cov(X, y); the intercept makes the fit
    pass through the means.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("a"), F.covar_pop(x1, x2).alias("b"), F.var_pop(x2).alias("d"),
        F.covar_pop(x1, y).alias("e"), F.covar_pop(x2, y).alias("f"), F.var_pop(y).alias("vy"),
    )
    # Collinear features (det 0) or a constant target leave the fit null.
    det = F.col("a") * F.col("d") - F.col("b") * F.col("b")
    b1 = F.try_divide(F.col("e") * F.col("d") - F.col("b") * F.col("f"), det)
    b2 = F.try_divide(F.col("a") * F.col("f") - F.col("b") * F.col("e"), det)
    fitted = stats.select("*", b1.alias("b1"), b2.alias("b2"))
    return fitted.select(
        "rows",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        "b1", "b2",
        F.try_divide(F.col("b1") * F.col("e") + F.col("b2") * F.col("f"), F.col("vy")).alias("r2"),
    )


def robust_scores(df: DataFrame, group: str, measures: dict[str, Column],
                  accuracy: int = 10000) -> DataFrame:
    """Add ``<name>_z`` = (x - median) / (1.4826 * MAD) per group for each measure.

    Where over half of a group's values are alike, the MAD is 0 and 1.2533 times the mean
    deviation from the median takes its place; where all are, scores are 0.

    Medians and MADs are approximate percentiles per group (partial
    aggregation, fixed-size sketches), joined back on the group key; the
    per-group statistics are small, so adaptive execution broadcasts them
    once their measured size allows.
    """
    names = list(measures)
    with_values = df.withColumns(measures)
    medians = with_values.groupBy(group).agg(
        *[F.percentile_approx(n, 0.5, accuracy).alias(f"{n}_med") for n in names])
    centred = with_values.join(medians, with_values[group].eqNullSafe(medians[group]), "left") \
        .drop(medians[group])
    off = {n: F.abs(F.col(n) - F.col(f"{n}_med")) for n in names}
    mads = centred.groupBy(group).agg(
        *[F.percentile_approx(off[n], 0.5, accuracy).alias(f"{n}_mad") for n in names],
        *[F.avg(off[n]).alias(f"{n}_mean") for n in names])
    scored = centred.join(mads, centred[group].eqNullSafe(mads[group]), "left").drop(mads[group])
    for n in names:
        scale = F.when(F.col(f"{n}_mad") > 0, F.col(f"{n}_mad") * 1.4826).otherwise(F.col(f"{n}_mean") * 1.2533)
        off_median = F.col(n) - F.col(f"{n}_med")
        scored = scored.withColumn(f"{n}_z", F.when(off_median == 0, 0.0).otherwise(F.try_divide(off_median, scale)))
    return scored.drop(*[f"{n}_{part}" for n in names for part in ("med", "mad", "mean")])


def tokenize(text: Column) -> Column:
    """Lower-cased letter/digit runs of ``text`` (an array of tokens)."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def text_classifier(label: str, tokens: str = "tokens", num_features: int = 1 << 16,
                    smoothing: float = 1.0) -> Pipeline:
    """Multinomial naive Bayes over hashed token counts (Spark ML).

    Token counts are hashed into ``num_features`` buckets, so the model --
    which Spark ships to every task that scores -- holds labels x
    ``num_features`` weights (about 0.5 MB per label by default), whatever
    the data volume; training is one distributed aggregation.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label_index", handleInvalid="skip"),
        HashingTF(inputCol=tokens, outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing,
                   modelType="multinomial", predictionCol="prediction_index",
                   probabilityCol="probability", rawPredictionCol="raw_prediction"),
    ])


def classify(model: PipelineModel, docs: DataFrame, into: str = "predicted") -> DataFrame:
    """Add the predicted label (``into``) and its posterior ``confidence``;
    ``docs`` need only the token column (the label indexer is not applied)."""
    indexer, hashing, bayes = model.stages
    scored = bayes.transform(hashing.transform(docs))
    to_label = IndexToString(inputCol="prediction_index", outputCol=into, labels=indexer.labels)
    return to_label.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability")))) \
        .drop("features", "raw_prediction", "probability", "prediction_index")


def cross_validate(docs: DataFrame, label: str, text: list[str], tokens: str = "tokens", folds: int = 5) -> DataFrame:
    """Predict every labelled row of ``docs`` by a ``text_classifier`` that hasn't seen its text.

    Rows that agree in the ``text`` columns share a fold (null equals null). Returns ``label``
    and ``predicted``, which is null where no other text is left to learn from.
    """
    hashed = docs.withColumn("text_hash", F.xxhash64(*text))
    ends = hashed.agg(F.min("text_hash").alias("first"), F.max("text_hash").alias("last")).first()
    # Two texts are told apart, so that few texts don't all fall into one fold.
    fold = F.when(F.col("text_hash") == ends["first"], 0).when(F.col("text_hash") == ends["last"], 1) \
        .otherwise(F.pmod("text_hash", F.lit(folds)))
    dealt = hashed.select(label, tokens, fold.alias("fold"))
    present = [row["fold"] for row in dealt.select("fold").distinct().collect()]
    if len(present) < 2:
        return dealt.select(label, F.lit(None).cast("string").alias("predicted"))
    parts = []
    for held_out in present:
        model = text_classifier(label, tokens).fit(dealt.where(F.col("fold") != held_out))
        parts.append(classify(model, dealt.where(F.col("fold") == held_out)).select(label, "predicted"))
    return reduce(DataFrame.unionByName, parts)
