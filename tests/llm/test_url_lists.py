"""Temporal list joins against a loop over entries in date order."""

from __future__ import annotations

import datetime as dt
import random
from urllib.parse import urlsplit

from tierline.llm.url_lists import judge_captures

ENTRIES = "domain string, path string, category string, listed boolean, dated date"
CAPTURES = "page_id long, url string, fetched_at timestamp, host string"


def on(day: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=day)


def blocked(url, day, entries):
    if url is None or day is None or not url.startswith("http"):
        return False
    parts = urlsplit(url)
    state = {}
    for domain, path, category, listed, dated in sorted(
            (e for e in entries if e[0] and e[4]), key=lambda e: (e[4], not e[3])):
        if dated <= on(day):
            state[domain, path or "/", category] = listed
    host, where = parts.hostname, parts.path or "/"
    # Of additions and removals on one date the removal comes last.
    return any(listed and (host == domain or host.endswith("." + domain))
               and (where == path or where.startswith(path.rstrip("/") + "/"))
               for (domain, path, _), listed in state.items())


def test_against_loop(spark):
    rng = random.Random(7)
    hosts = ["a.example", "b.a.example", "c.example", "xa.example", "example", "d.c.example"]
    entries = [(rng.choice(hosts), rng.choice([None, "/", "/x", "/x/y"]), rng.choice(["p", "q"]),
                rng.random() < 0.6, on(rng.randrange(40))) for _ in range(60)]
    entries += [(None, "/", "p", True, on(1)), ("a.example", "/", "p", True, None)]
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in hosts for p in ("", "/", "/x", "/xy", "/x/y?z", "/x/y/z#f")]
    captures = [(i, rng.choice(urls), rng.randrange(50)) for i in range(600)]
    captures += [(600, None, 3), (601, "no url", 3), (602, urls[0], None), (5, captures[5][1], captures[5][2])]
    rows = [(i, u, d if d is None else dt.datetime.combine(on(d), dt.time()), "kept out") for i, u, d in captures]
    got = judge_captures(spark.createDataFrame(rows, CAPTURES).drop("host"), spark.createDataFrame(entries, ENTRIES))
    assert sorted((r.page_id, r.blocked) for r in got.collect()) == sorted(
        (i, blocked(u, d, entries)) for i, u, d in captures)


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.example/", dt.datetime(2024, 1, 1))],
                                     "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], ENTRIES)
    assert [r.blocked for r in judge_captures(captures, entries).collect()] == [False]
    assert judge_captures(captures.limit(0), entries).count() == 0
