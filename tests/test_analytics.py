"""Graphs, models and approximate summaries against exact brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.operators.graph import connected_components
from tierline.operators.models import robust_scores
from tierline.operators.refine import refine
from tierline.plans import analytics as AN
from tierline.plans.applications import load_silver
from tierline.schemas import KEY


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return [r.asDict() for r in load_silver(spark, sf001).collect()]


def test_components_on_made_up_chain(spark):
    # A long chain a1-g-a2-g2-a3 ... checks convergence over many rounds.
    nodes = [("n", f"a{i}", f"a{i}") for i in range(12)] + [("h", f"g{i}", None) for i in range(11)]
    edges = [("n", f"a{i}", "h", f"g{i}") for i in range(11)] + \
            [("n", f"a{i + 1}", "h", f"g{i}") for i in range(11)] + [("n", "a0", "n", "a0")]
    labels = connected_components(
        spark.createDataFrame(nodes, "kind string, value string, seed string"),
        spark.createDataFrame(edges, "src_kind string, src_value string, dst_kind string, dst_value string"))
    assert {r.label for r in labels.collect()} == {"a0"}


def test_org_entity_resolution(spark, sf001, silver):
    uf = UnionFind()
    names = set()
    for r in silver:
        o = r["org_name"]
        if not o:
            continue
        names.add(o)
        uf.find(("name", o))
        if r["gst"]:
            uf.union(("name", o), ("gst", r["gst"]))
        if r["org_website"]:
            uf.union(("name", o), ("web", r["org_website"]))
    comps = defaultdict(list)
    for o in names:
        comps[uf.find(("name", o))].append(o)
    want = {o: (min(c), len(c)) for c in comps.values() for o in c}
    got = {r.org_name: (r.cluster_id, r.cluster_size)
           for r in AN.org_entity_resolution(spark, sf001).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_user_org_clusters(spark, sf001, silver):
    uf = UnionFind()
    users = set()
    for r in silver:
        if r["email"] is None:
            continue
        users.add(r["email"])
        uf.find(("u", r["email"]))
        if r["org_name"]:
            uf.union(("u", r["email"]), ("o", r["org_name"]))
    members = defaultdict(list)
    for node in list(uf.parent):
        members[uf.find(node)].append(node)
    want = {}
    for ms in members.values():
        us = [v for k, v in ms if k == "u"]
        for u in us:
            want[u] = (min(us), len(us), sum(1 for k, _ in ms if k == "o"))
    got = {r.email: (r.cluster_id, r.users, r.organizations)
           for r in AN.user_org_clusters(spark, sf001).collect()}
    assert got == want


def test_fare_linear_model(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet").collect()
    xs, ys = [], []
    for t in trips:
        if t.fare_amount is None or t.fare_amount < 0 or not t.trip_distance > 0:
            continue
        if t.tpep_dropoff_datetime is None or t.tpep_dropoff_datetime < t.tpep_pickup_datetime:
            continue
        minutes = (t.tpep_dropoff_datetime - t.tpep_pickup_datetime).total_seconds() / 60
        xs.append((1.0, t.trip_distance, minutes))
        ys.append(t.fare_amount)
    x, y = np.array(xs), np.array(ys)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ coef) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = AN.fare_linear_model(spark, sf001).first()
    assert got.rows == len(ys)
    for a, b in [(got.intercept, coef[0]), (got.per_mile, coef[1]), (got.per_minute, coef[2]),
                 (got.r2, r2)]:
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_text_classifier_held_out_accuracy(spark):
    from tierline.operators.models import classify, text_classifier, tokenize
    # Made-up application texts whose words depend on the domain.
    vocab = {"Health": ["clinic", "doctor", "patients", "medicine"],
             "Farming": ["crop", "farmers", "soil", "mandi"],
             "Banking": ["loan", "account", "upi", "credit"]}
    rows = []
    for i in range(600):
        label = list(vocab)[i % 3]
        words = [vocab[label][(i * 7 + k) % 4] for k in range(3)] + ["app", "voice", f"w{i % 11}"]
        rows.append((i, label, " ".join(words)))
    docs = spark.createDataFrame(rows, "id int, domain string, text string") \
        .withColumn("tokens", tokenize(F.col("text")))
    train, test = docs.where("id % 5 <> 0"), docs.where("id % 5 = 0")
    model = text_classifier("domain").fit(train)
    scored = classify(model, test).collect()
    accuracy = sum(r.predicted == r.domain for r in scored) / len(scored)
    assert accuracy > 0.95 and all(0 < r.confidence <= 1 for r in scored)


def test_service_domain_classifier_fills_gaps(spark, sf001, silver):
    filled = AN.service_domain_classifier(spark, sf001).collect()
    assert len(filled) == len(silver)
    domains = {r["service_domain"] for r in silver if r["service_domain"] is not None}
    for r in filled:
        if r.service_domain is None and r.confidence is None:
            assert r.predicted_service_domain is None and r.filled_service_domain is None
        elif r.service_domain is None:
            assert r.predicted_service_domain in domains and r.filled_service_domain == r.predicted_service_domain
        else:
            assert r.predicted_service_domain is None and r.filled_service_domain == r.service_domain


    wordless = {tuple(r[k] for k in KEY) for r in silver if r["service_domain"] is None
                and not any(c.isalnum() for c in (r["application_name"] or "") + (r["use_case"] or ""))}
    unfilled = {tuple(r[k] for k in KEY) for r in filled if r.filled_service_domain is None}
    assert unfilled == wordless


def test_classifier_accuracy_on_described_applications(spark, sf001):
    described = refine(spark.read.parquet(f"{sf001}/described_applications.parquet"))
    domains = Counter(r.service_domain for r in described.where("service_domain is not null").collect())
    got = AN.service_domain_classifier_accuracy(spark, sf001).first()
    assert got.labelled_rows == sum(domains.values())
    assert got.accuracy == got.correct_rows / got.labelled_rows
    assert got.most_frequent_rate == max(domains.values()) / got.labelled_rows
    assert got.accuracy >= 2 * got.most_frequent_rate and got.fill_in_trusted


@pytest.mark.parametrize("rows, want", [
    ([], (0, 0, None, None, False)),
    ([(None, "a", "b")], (0, 0, None, None, False)),
    # The only text there is: nothing to learn from.
    ([("Health", "clinic", None)] * 3, (3, 0, 0, 1, False)),
    # Two texts of one domain teach each other.
    ([("Health", "clinic", None), ("Health", None, "doctor"), ("Health", "clinic", None)], (3, 3, 1, 1, False)),
    # A text with two domains is never learned from its own copies.
    ([("Health", "clinic", "x")] * 3 + [("Law", "court", "y")] * 2, (5, 0, 0, 0.6, False)),
])
def test_classifier_accuracy_learns_from_other_texts_only(spark, rows, want):
    """Made-up silver rows."""
    silver = spark.createDataFrame(rows, "service_domain string, application_name string, use_case string")
    assert tuple(AN.classifier_accuracy(silver).first()) == want


def test_scores_where_most_values_are_alike(spark):
    """Made-up groups: a value near the usual one is no outlier, however common the usual one is."""
    rows = [("a", 5.0)] * 6 + [("a", 5.5), ("a", 4.5), ("a", None)] + [("b", 1.0)] * 3
    scored = robust_scores(spark.createDataFrame(rows, "g string, x double"), "g", {"v": F.col("x")}).collect()
    got = {(r.g, r.x): r.v_z for r in scored}
    assert got["a", 5.0] == got["b", 1.0] == 0 and got["a", None] is None
    assert math.isclose(got["a", 5.5], 0.5 / (1.2533 / 8)) and got["a", 4.5] == -got["a", 5.5]


def test_trip_anomaly_flags_outliers(spark, sf001):
    scored = AN.trip_anomaly_detection(spark, sf001)
    glitch = scored.where("fare_amount = 99999.99").collect()
    assert glitch and all(r.is_anomaly and "fare" in r.unusual_measures for r in glitch)
    assert all(bool(r.unusual_measures) == r.is_anomaly for r in scored.limit(500).collect())
    share = scored.where("is_anomaly").count() / scored.count()
    assert share < 0.5


def test_approx_unique_users_by_domain(spark, sf001, silver):
    groups = defaultdict(list)
    for r in silver:
        groups[r["service_domain"]].append(r)
    got = {r.service_domain: r for r in AN.approx_unique_users_by_domain(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for d, rs in groups.items():
        users = len({r["email"] for r in rs if r["email"] is not None})
        orgs = len({r["org_name"] for r in rs if r["org_name"] is not None})
        g = got[d]
        assert g.total_applications == len(rs)
        for est, exact in [(g.approx_unique_users, users), (g.approx_unique_organizations, orgs)]:
            assert abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)
            assert 0 <= est <= len(rs)


def test_approx_daily_unique_users(spark, sf001, silver):
    per_day = defaultdict(list)
    for r in silver:
        if r["created_on"] is not None:
            per_day[r["created_on"].strftime("%Y-%m-%d")].append(r["email"])
    got = {r.application_date: r for r in AN.approx_daily_unique_users(spark, sf001).collect()}
    assert got.keys() == per_day.keys()
    for d, emails in per_day.items():
        exact = len({e for e in emails if e is not None})
        assert got[d].total_applications == len(emails)
        assert abs(got[d].approx_unique_users - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_fare_quantiles(spark, sf001):
    fares = defaultdict(list)
    for t in spark.read.parquet(f"{sf001}/trips.parquet").collect():
        if t.fare_amount is not None:
            fares[t.pickup_zip].append(t.fare_amount)
    got = {r.pickup_zip: r for r in AN.approx_fare_quantiles_by_zip(spark, sf001).collect()}
    assert got.keys() == fares.keys()
    for z, fs in fares.items():
        n = len(fs)
        assert got[z].fares == n
        for q, v in [(0.5, got[z].p50), (0.9, got[z].p90), (0.99, got[z].p99)]:
            assert v in fs
            target = math.ceil(q * n)
            assert sum(f < v for f in fs) <= target + 0.01 * n
            assert sum(f <= v for f in fs) >= target - 0.01 * n


def test_approx_top_organizations(spark, sf001, silver):
    counts = Counter(r["org_name"] for r in silver if r["org_name"])
    n = len(silver)
    got = {r.org_name: r.approx_applications for r in AN.approx_top_organizations(spark, sf001).collect()}
    assert len(got) <= 20
    for org, c in counts.items():
        if c >= 0.02 * n:
            assert org in got
        if c < 0.01 * n:
            assert org not in got
    for org, est in got.items():
        assert abs(est - counts[org]) <= 0.005 * n
