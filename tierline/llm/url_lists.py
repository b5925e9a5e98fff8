"""Filter captured URLs by dated lists: an entry counts only while it was active.

Dated list entries (a domain, perhaps with a path, is added or removed on a
date) become validity intervals. Each host looks up the intervals of its own
domain and of the domains above it once, however many captures it has; each
capture then takes the entries that were active when it was fetched.

Everything is a built-in function. The intervals of a host are stored before the
last join, so that a host with a large part of all captures can be split there.

A null or unreadable URL, and a capture without a time, match nothing. Entries
without a domain or date are ignored; of several on one date a removal wins.
Repeated captures are judged one by one, and other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import materialize


def host_of(url: Column) -> Column:
    """The host of an absolute http(s) URL in lower case, or null."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?i:https?)://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a URL, at least ``/``."""
    path = F.regexp_extract(url, r"^\s*(?i:https?)://[^/?#]*([^?#]*)", 1)
    return F.when(path == "", "/").otherwise(path)


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, path, category, listed, dated) into intervals.

    ``listed`` tells an addition from a removal. An interval runs from an
    addition to the next removal of the same domain, path and category.
    """
    key = ["domain", "path", "category"]
    clean = entries.select(F.lower("domain").alias("domain"), F.coalesce("path", F.lit("/")).alias("path"),
                           F.coalesce("category", F.lit("")).alias("category"), "listed",
                           F.col("dated").cast("timestamp").alias("dated")).dropna()
    days = clean.groupBy(*key, "dated").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy(*key).orderBy("dated")
    changes = days.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return (changes.withColumn("until", F.lead("dated").over(order)).where("listed")
            .select(*key, F.col("dated").alias("since"), "until"))


def intervals_by_host(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each host the intervals of every listed domain that it belongs to."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (hosts.select("host", F.explode(domains).alias("domain")).join(intervals, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
                "since", "until", "domain", "path", "category"))).alias("_intervals")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, the ``matches`` active at ``fetched_at``, and ``blocked``."""
    known = captures.withColumns({"host": host_of(F.col("url")), "_path": path_of(F.col("url"))})
    hosts = known.select("host").dropna().distinct()
    listed = materialize(intervals_by_host(hosts, validity(entries)))

    def active(i: Column) -> Column:
        folder = F.when(i["path"].endswith("/"), i["path"]).otherwise(F.concat(i["path"], F.lit("/")))
        return ((i["since"] <= F.col("fetched_at")) & (i["until"].isNull() | (F.col("fetched_at") < i["until"]))
                & ((F.col("_path") == i["path"]) | F.startswith("_path", folder)))
    matches = F.coalesce(F.filter("_intervals", active), F.expr("slice(_intervals, 1, 0)"), F.array().cast(
        listed.schema["_intervals"].dataType))
    return (known.join(listed, "host", "left").withColumn("matches", matches)
            .withColumn("blocked", F.size("matches") > 0)
            .select(*captures.columns, "host", "matches", "blocked"))
