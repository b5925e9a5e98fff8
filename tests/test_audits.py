"""Audit reports checked against plain-Python computations over the rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import brute
from tierline.plans import audits
from tierline.schemas import RECORD_FIELDS


@pytest.fixture(scope="module")
def bronze_rows(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(f"{sf001}/application_records.parquet").collect()]


def test_duplicate_key_report(spark, sf001, bronze_rows):
    groups = defaultdict(list)
    for r in bronze_rows:
        groups[brute.application_key(r)].append(r)
    want = {k: (len(v), len({tuple(r[f] for f in RECORD_FIELDS) for r in v}),
                len({r["batch_id"] for r in v})) for k, v in groups.items() if len(v) >= 2}
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in audits.duplicate_key_report(spark, sf001).collect()}
    assert got == want


def test_near_duplicate_keys(spark, sf001, bronze_rows):
    silver_keys, rows = defaultdict(set), Counter()
    for r in bronze_rows:
        key = brute.application_key(r)
        norm = tuple(brute.normalize(p) for p in key)
        silver_keys[norm].add(key)
        rows[norm] += 1
    want = {n: (len(k), rows[n]) for n, k in silver_keys.items() if len(k) >= 2}
    got = {tuple(r[:3]): (r[3], r[4]) for r in audits.near_duplicate_keys(spark, sf001).collect()}
    assert got == want and want


def test_quarantine(spark, sf001, bronze_rows, tmp_store):
    want = Counter()
    for r in bronze_rows:
        reasons = []
        if brute.json_object(r["application_details"]) is None:
            reasons.append("bad_application")
        if brute.iso_utc(r["created_on"]) is None:
            reasons.append("bad_created_on")
        if brute.json_object(r["org"]) is None:
            reasons.append("bad_org")
        if not brute.trim_spaces(r["email"]):
            reasons.append("missing_email")
        if reasons:
            want[(r["api_key_name"], r["email"], r["batch_id"], tuple(reasons))] += 1
    got = Counter((r.api_key_name, r.email, r.batch_id, tuple(r.reasons))
                  for r in audits.quarantine_bad_records(spark, sf001, store_root=tmp_store).collect())
    assert got == want


def test_late_records(spark, sf001, bronze_rows):
    per = defaultdict(lambda: [0, 0, None])
    for r in bronze_rows:
        s = per[r["batch_id"]]
        s[0] += 1
        created = brute.iso_utc(r["created_on"])
        if created is not None:
            late = (brute.utc_naive(r["_ingestion_timestamp"]) - created).total_seconds() / 3600
            s[1] += late > 7 * 24
            s[2] = late if s[2] is None else max(s[2], late)
    got = {r.batch_id: (r.rows, r.late_rows, r.max_lateness_hours)
           for r in audits.late_record_report(spark, sf001).collect()}
    assert got.keys() == per.keys()
    for b, (n, late, mx) in per.items():
        assert got[b][:2] == (n, late)
        assert (mx is None and got[b][2] is None) or abs(got[b][2] - mx) < 1e-6


def test_ingestion_batch_stats(spark, sf001, bronze_rows):
    first, per = {}, defaultdict(set)
    for r in sorted(bronze_rows, key=lambda r: r["batch_id"]):
        key = brute.application_key(r)
        first.setdefault(key, r["batch_id"])
        per[r["batch_id"]].add(key)
    new = Counter(first.values())
    got = {r.batch_id: (r.distinct_keys, r.new_keys) for r in
           audits.ingestion_batch_stats(spark, sf001).collect()}
    assert got == {b: (len(k), new.get(b, 0)) for b, k in per.items()}
    assert sum(new.values()) == len(first)


def test_timestamp_audit(spark, sf001, bronze_rows):
    texts = Counter(t for r in bronze_rows for t in (r["created_on"], r["updated_on"]) if t is not None)
    got = {r.raw_text: (r.parsed, r.parsed_ok, r.occurrences)
           for r in audits.timestamp_parse_audit(spark, sf001).collect()}
    want = {t: (brute.iso_utc(t), brute.iso_utc(t) is not None, n) for t, n in texts.items()}
    assert got == want
    assert any(not ok for _, ok, _ in want.values())


def test_timestamp_audit_strict_fails(spark, sf001):
    with pytest.raises(Exception, match="unparseable timestamp"):
        audits.timestamp_parse_audit(spark, sf001, strict=True).collect()


def test_parse_org_fields(spark, sf001, bronze_rows):
    from tierline.schemas import ORG_FIELDS, ORG_FLAGS
    got = {r.org: r for r in audits.parse_org_fields(spark, sf001).collect()}
    texts = {r["org"] for r in bronze_rows if r["org"] is not None}
    assert set(got) == texts
    for text in texts:
        doc = brute.json_object(text)
        for f in ORG_FIELDS:
            if f in ORG_FLAGS:
                v = None if doc is None else doc.get(f)
                assert got[text][f] == (v if isinstance(v, bool) else None)
            else:
                assert got[text][f] == brute.text_field(doc, f), (text, f)


def test_parse_application_fields(spark, sf001, bronze_rows):
    from tierline.schemas import APPLICATION_FIELDS
    got = {r.application_details: r for r in audits.parse_application_fields(spark, sf001).collect()}
    texts = {r["application_details"] for r in bronze_rows if r["application_details"] is not None}
    assert set(got) == texts
    for text in texts:
        doc = brute.json_object(text)
        for f in APPLICATION_FIELDS:
            assert got[text][f] == brute.text_field(doc, f), (text, f)


def test_column_null_profile(spark, sf001):
    from tierline.plans.applications import load_silver
    silver = [r.asDict() for r in load_silver(spark, sf001).collect()]
    got = {r.column_name: r for r in audits.column_null_profile(spark, sf001).collect()}
    assert len(got) == 24
    for name, r in got.items():
        values = [s[name] for s in silver]
        assert r.row_count == len(silver)
        assert r.null_count == sum(v is None for v in values)
        assert r.distinct_count == len({v for v in values if v is not None})
        if isinstance(next((v for v in values if v is not None), ""), str):
            assert r.blank_count == sum(v is not None and v.strip(" ") == "" for v in values)
        else:
            assert r.blank_count is None


def test_detail_fields_parse(spark, sf001):
    rows = audits.detail_fields_parse(spark, sf001).collect()
    assert rows and all(r.plugin_count == len(r.plugin_names or []) for r in rows)
    assert any(r.hackathon_events > 0 for r in rows)
