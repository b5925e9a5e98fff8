"""Approximate summaries, entity graphs and models over silver and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.graph import connected_components
from tierline.operators.models import (classify, cross_validate, linear_fit, robust_scores, text_classifier,
                                       tokenize)
from tierline.operators.refine import refine
from tierline.operators.summarize import top_n
from tierline.plans.applications import load_silver
from tierline.plans.gold import with_application_date
from tierline.plans.trips import duration_minutes, load_trips, usable_duration
from tierline.schemas import KEY, TRIP_COLUMNS
from tierline.session import materialize
from tierline.sources.tables import read_input

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_unique_users_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service domain: exact applications, estimated distinct users and
    organizations (HyperLogLog++ sketches merged map-side; no distinct shuffle)."""
    silver = load_silver(spark, data_dir)
    counted = silver.groupBy("service_domain").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.approx_count_distinct("email", DISTINCT_RSD).alias("u"),
        F.approx_count_distinct("org_name", DISTINCT_RSD).alias("o"))
    return counted.select(
        "service_domain", "total_applications",
        F.least("u", "total_applications").alias("approx_unique_users"),
        F.least("o", "total_applications").alias("approx_unique_organizations"))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation day: exact applications and estimated distinct users."""
    dated = with_application_date(load_silver(spark, data_dir))
    counted = dated.groupBy("application_date").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.approx_count_distinct("email", DISTINCT_RSD).alias("u"))
    return counted.select("application_date", "total_applications",
                          F.least("u", "total_applications").alias("approx_unique_users"))


def approx_fare_quantiles_by_zip(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Per pickup zone: fare count and approximate 50th, 90th, 99th percentiles
    (rank error at most 1/accuracy of the zone's fares)."""
    fares = load_trips(spark, data_dir).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return fares.groupBy("pickup_zip").agg(F.count(F.lit(1)).alias("fares"), q.alias("q")) \
        .select("pickup_zip", "fares", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))


def approx_top_organizations(spark: SparkSession, data_dir: str, n: int = 20,
                             min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter organizations: at most ``n`` named organizations holding
    at least ``min_share`` of silver rows, by application count.

    Counts are map-side partial sums, so the pass over silver ships one
    counter per organization and partition; the silver total is a scalar
    subquery.
    """
    silver = load_silver(spark, data_dir)
    total = silver.select(F.count(F.lit(1))).scalar()
    named = silver.where(F.col("org_name").isNotNull() & (F.col("org_name") != ""))
    per_org = named.groupBy("org_name").agg(F.count(F.lit(1)).alias("approx_applications"))
    heavy = per_org.where(F.col("approx_applications") >= total * F.lit(min_share))
    ranked = top_n(heavy, n, [F.col("approx_applications").desc(), F.col("org_name").asc()])
    return ranked.select("org_name", "approx_applications")


# --------------------------------------------------------------------------
# entity graphs


def _named(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def org_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organization names linked by a shared GST number or website.

    Names and attribute values form a bipartite graph (name -- 'gst' value,
    name -- 'web' value); its connected components are the clusters, named by
    their smallest org name.
    """
    silver = materialize(load_silver(spark, data_dir).where(_named("org_name"))
                         .select("org_name", "gst", "org_website"))
    names = silver.select(F.lit("name").alias("kind"), F.col("org_name").alias("value"),
                          F.col("org_name").alias("seed")).distinct()
    links = silver.where(_named("gst")).select(
        F.col("org_name").alias("src_value"), F.lit("gst").alias("dst_kind"),
        F.col("gst").alias("dst_value")).unionByName(
        silver.where(_named("org_website")).select(
            F.col("org_name").alias("src_value"), F.lit("web").alias("dst_kind"),
            F.col("org_website").alias("dst_value"))
    ).distinct().withColumn("src_kind", F.lit("name"))
    attrs = links.select(F.col("dst_kind").alias("kind"), F.col("dst_value").alias("value"),
                         F.lit(None).cast("string").alias("seed"))
    labels = connected_components(names.unionByName(attrs), links, seed_kind="name")
    named = labels.where(F.col("kind") == "name").select(
        F.col("value").alias("org_name"), F.col("label").alias("cluster_id"))
    sizes = named.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster_id").select("org_name", "cluster_id", "cluster_size")


def user_org_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of users (emails) and organizations they registered
    applications for; each user row carries its group's smallest email and
    the group's user and organization counts."""
    silver = materialize(load_silver(spark, data_dir).where(F.col("email").isNotNull())
                         .select("email", "org_name"))
    users = silver.select(F.lit("user").alias("kind"), F.col("email").alias("value"),
                          F.col("email").alias("seed")).distinct()
    links = silver.where(_named("org_name")).select(
        F.lit("user").alias("src_kind"), F.col("email").alias("src_value"),
        F.lit("org").alias("dst_kind"), F.col("org_name").alias("dst_value")).distinct()
    orgs = links.select(F.col("dst_kind").alias("kind"), F.col("dst_value").alias("value"),
                        F.lit(None).cast("string").alias("seed"))
    labels = connected_components(users.unionByName(orgs), links, seed_kind="user")
    sizes = labels.groupBy("label").agg(
        F.count(F.when(F.col("kind") == "user", 1)).alias("users"),
        F.count(F.when(F.col("kind") == "org", 1)).alias("organizations"))
    return labels.where(F.col("kind") == "user").join(sizes, "label").select(
        F.col("value").alias("email"), F.col("label").alias("cluster_id"), "users",
        "organizations")


# --------------------------------------------------------------------------
# models


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS fit of fare on distance (miles) and duration (minutes) over usable
    trips: fare present and not negative, distance above 0, dropoff present
    and not before pickup."""
    trips = load_trips(spark, data_dir).where(
        F.col("fare_amount").isNotNull() & (F.col("fare_amount") >= 0)
        & (F.col("trip_distance") > 0) & usable_duration())
    fit = linear_fit(trips.withColumn("duration_min", duration_minutes()),
                     "fare_amount", "trip_distance", "duration_min")
    return fit.select("rows", "intercept", F.col("b1").alias("per_mile"),
                      F.col("b2").alias("per_minute"), "r2")


def trip_anomaly_scores(trips: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of fare, distance and duration within the pickup zone.

    ``anomaly_score`` is the largest absolute z-score; a trip is flagged when
    it exceeds ``threshold``, and ``unusual_measures`` names the measures
    that do.
    """
    duration = F.when(F.col("tpep_dropoff_datetime").isNotNull(), duration_minutes())
    scored = robust_scores(trips, "pickup_zip", {
        "fare": F.col("fare_amount"), "distance": F.col("trip_distance"), "duration": duration})
    score = F.greatest(F.abs("fare_z"), F.abs("distance_z"), F.abs("duration_z"))
    unusual = F.array_compact(F.array(*[
        F.when(F.abs(f"{m}_z") > threshold, F.lit(m)) for m in ("distance", "duration", "fare")]))
    return scored.withColumn("anomaly_score", score) \
        .withColumn("is_anomaly", F.coalesce(F.col("anomaly_score") > threshold, F.lit(False))) \
        .withColumn("unusual_measures", unusual) \
        .select(*TRIP_COLUMNS, "fare_z", "distance_z", "duration_z", "anomaly_score", "is_anomaly",
                "unusual_measures")


def trip_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its per-zone robust z-scores and an anomaly flag."""
    return trip_anomaly_scores(load_trips(spark, data_dir))


DESCRIPTION = ["application_name", "use_case"]


def _with_tokens(silver: DataFrame) -> DataFrame:
    return silver.withColumn("tokens", tokenize(F.concat_ws(" ", *DESCRIPTION)))


def service_domain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn service domain from application name and use case, and fill it in
    where silver has none.

    A naive Bayes model is trained on silver rows that have a domain. Returns
    every silver key with its observed ``service_domain``, the
    ``predicted_service_domain`` and its ``confidence`` (only for rows without a
    domain whose text has a word), and ``filled_service_domain`` (observed, else predicted).
    """
    docs = materialize(_with_tokens(load_silver(spark, data_dir)).select(*KEY, "service_domain", "tokens"))
    labelled = docs.where(F.col("service_domain").isNotNull())
    if labelled.isEmpty():
        scored = docs.select("*", F.lit(None).cast("string").alias("predicted"),
                             F.lit(None).cast("double").alias("confidence"))
    else:
        scored = classify(text_classifier("service_domain").fit(labelled), docs)
    fill = F.col("service_domain").isNull() & (F.size("tokens") > 0)
    predicted = F.when(fill, F.col("predicted"))
    return scored.select(*KEY, "service_domain", predicted.alias("predicted_service_domain"),
                         F.when(fill, F.col("confidence")).alias("confidence"),
                         F.coalesce("service_domain", predicted).alias("filled_service_domain"))


def classifier_accuracy(silver: DataFrame) -> DataFrame:
    """How often the service domain classifier is right about texts that it hasn't seen.

    One row: labelled_rows, correct_rows, accuracy, most_frequent_rate (what always naming
    the most frequent domain would reach) and fill_in_trusted, whether the classifier beats
    it. Without labelled rows there is nothing to trust, and both rates are null.
    """
    labelled = materialize(_with_tokens(silver.where(F.col("service_domain").isNotNull()))
                           .select("service_domain", *DESCRIPTION, "tokens"))
    scored = cross_validate(labelled, "service_domain", DESCRIPTION)
    per_domain = scored.groupBy("service_domain").agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted") == F.col("service_domain")).alias("right"))
    total = per_domain.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("labelled_rows"),
                           F.coalesce(F.sum("right"), F.lit(0)).alias("correct_rows"), F.max("n").alias("most"))
    accuracy = F.try_divide("correct_rows", "labelled_rows")
    usual = F.try_divide("most", "labelled_rows")
    return total.select("labelled_rows", "correct_rows", accuracy.alias("accuracy"), usual.alias("most_frequent_rate"),
                        F.coalesce(accuracy > usual, F.lit(False)).alias("fill_in_trusted"))


def service_domain_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``classifier_accuracy`` on the applications whose texts describe their domain."""
    return classifier_accuracy(refine(read_input(spark, data_dir, "described_applications")))
