"""Silver-based reports checked against plain-Python computations over silver."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tierline.plans import applications as A
from tierline.plans import validation as V


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return [r.asDict() for r in A.load_silver(spark, sf001).collect()]


def day(ts):
    return ts.date()


def month(ts):
    return ts.strftime("%Y-%m")


def test_org_top_domain(spark, sf001, silver):
    counts = defaultdict(Counter)
    rows = Counter()
    for r in silver:
        if r["org_name"] is not None:
            rows[r["org_name"]] += 1
            if r["service_domain"] is not None:
                counts[r["org_name"]][r["service_domain"]] += 1
    want = {}
    for org, n in rows.items():
        best = min(counts[org].items(), key=lambda kv: (-kv[1], kv[0])) if counts[org] else (None, 0)
        want[org] = (n, best[0], best[1])
    got = {r.org_name: (r.org_rows, r.top_service_domain, r.domain_rows)
           for r in A.org_top_domain(spark, sf001).collect()}
    assert got == want


def test_email_domain_summary(spark, sf001, silver):
    groups = defaultdict(list)
    for r in silver:
        e = r["email"]
        groups[e.rsplit("@", 1)[1].lower() if e is not None and "@" in e else None].append(r)
    want = {d: (len(rs), len({r["email"] for r in rs if r["email"] is not None}),
                len({r["org_name"] for r in rs if r["org_name"] is not None}))
            for d, rs in groups.items()}
    got = {r.email_domain: tuple(r[1:]) for r in A.email_domain_summary(spark, sf001).collect()}
    assert got == want


def test_channel_share_by_month(spark, sf001, silver):
    counts = Counter((month(r["created_on"]), r["usage_channel"]) for r in silver if r["created_on"])
    totals = Counter()
    for (m, _), n in counts.items():
        totals[m] += n
    got = {(r.month, r.usage_channel): (r.applications, r.share)
           for r in A.channel_share_by_month(spark, sf001).collect()}
    assert got.keys() == counts.keys()
    for k, n in counts.items():
        assert got[k][0] == n and abs(got[k][1] - n / totals[k[0]]) < 1e-12


def test_new_users_by_day(spark, sf001, silver):
    first = {}
    for r in silver:
        if r["email"] is not None and r["created_on"] is not None:
            d = day(r["created_on"])
            first[r["email"]] = min(first.get(r["email"], d), d)
    per_day = Counter(first.values())
    running, want = 0, {}
    for d in sorted(per_day):
        running += per_day[d]
        want[d] = (per_day[d], running)
    got = {r.first_day: (r.new_users, r.cumulative_users) for r in A.new_users_by_day(spark, sf001).collect()}
    assert got == want


def test_rolling_7day_trend(spark, sf001, silver):
    dated = [(day(r["created_on"]), r["email"]) for r in silver if r["created_on"] is not None]
    days = {d for d, _ in dated}
    want = {}
    for d in days:
        window = [(x, e) for x, e in dated if d - dt.timedelta(days=6) <= x <= d]
        want[d] = (sum(1 for x, _ in dated if x == d), len(window),
                   len({e for _, e in window if e is not None}))
    got = {r.day: (r.applications_day, r.applications_7d, r.unique_users_7d)
           for r in A.rolling_7day_trend(spark, sf001).collect()}
    assert got == want


def test_user_cohort_retention(spark, sf001, silver):
    months = defaultdict(set)
    for r in silver:
        if r["email"] is not None and r["created_on"] is not None:
            c = r["created_on"]
            months[r["email"]].add((c.year, c.month))
    active, size = Counter(), Counter()
    for user, ms in months.items():
        cohort = min(ms)
        size[cohort] += 1
        for y, m in ms:
            active[(cohort, (y - cohort[0]) * 12 + m - cohort[1])] += 1
    want = {(f"{c[0]:04d}-{c[1]:02d}", off): (n, size[c]) for (c, off), n in active.items()}
    got = {(r.cohort_month, r.month_offset): (r.active_users, r.cohort_size)
           for r in A.user_cohort_retention(spark, sf001).collect()}
    assert got == want


def test_org_attribute_conflicts(spark, sf001, silver):
    states, gsts, rows = defaultdict(set), defaultdict(set), Counter()
    for r in silver:
        o = r["org_name"]
        if o:
            rows[o] += 1
            if r["state"] is not None:
                states[o].add(r["state"])
            if r["gst"] is not None:
                gsts[o].add(r["gst"])
    want = {o: (sorted(states[o]), sorted(gsts[o]), n) for o, n in rows.items()
            if len(states[o]) > 1 or len(gsts[o]) > 1}
    got = {r.org_name: (list(r.states), list(r.gsts), r.rows)
           for r in A.org_attribute_conflicts(spark, sf001).collect()}
    assert got == want and want


def test_domain_channel_pivot(spark, sf001, silver):
    counts = Counter(r["service_domain"] for r in silver)
    got = A.domain_channel_pivot(spark, sf001).collect()
    assert {r.service_domain: r.total_applications for r in got} == dict(counts)
    for r in got:
        assert sum(v for k, v in r.asDict().items()
                   if k not in ("service_domain", "total_applications")) == r.total_applications


def test_layer_row_counts_and_consistency(spark, sf001, silver):
    counts = {r.table_name: r.row_count for r in V.layer_row_counts(spark, sf001).collect()}
    assert counts["silver"] == len(silver) and counts["bronze"] >= len(silver)
    assert counts["gold_service_domain"] == len({r["service_domain"] for r in silver})
    assert counts["gold_daily_trend"] == len({day(r["created_on"]) for r in silver if r["created_on"]})
    checks = V.gold_consistency_check(spark, sf001).collect()
    assert len(checks) == 5 and all(c.passed for c in checks)
    rec = V.bronze_silver_reconcile(spark, sf001).first()
    assert (rec.silver_count, rec.removed, rec.passed) == (
        len(silver), counts["bronze"] - len(silver), True)
