"""Repair against an exhaustive search over all edits, and the faults of made-up turns."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tierline.llm import repair
from tierline.llm.repair import (COSTS, STRETCH, Turn, apply_edits, cheapest_edits, find_faults, plan_edits,
                                 repair_conversations, repair_report)

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns, inserts=2):
    """Every way to edit ``turns``: (cost, letters, role initials)."""
    ways = {(0, "", "", inserts)}
    for turn in [*turns, None]:
        grown, new = set(ways), ways
        while new:
            new = {(c + COSTS.insert, a + "I", r + x, n - 1) for c, a, r, n in new if n for x in "ua"} - grown
            grown |= new
        if turn is None:
            return grown
        ways = {(c + COSTS.delete, a + "D", r, n) for c, a, r, n in grown}
        if turn.fault in (None, "truncated"):
            extra = COSTS.truncated if turn.fault else 0
            ways |= {(c + extra, a + "K", r + turn.initial, n) for c, a, r, n in grown}
            ways |= {(c + extra + 1, a + "R", r + x, n) for c, a, r, n in grown for x in "ua"}


def made_up_turns(random_state, length):
    return [Turn(random_state.choice("uuaas "), random_state.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
            for _ in range(length)]


def test_cheapest_and_least_edits():
    chance = random.Random(5)
    for i in range(250):
        turns = made_up_turns(chance, i % 6)
        least = min((c, a) for c, a, roles, _ in all_edits(turns) if SOUND.fullmatch(roles))
        assert plan_edits(turns) == least, turns


def test_stretches_give_the_same_as_one_search(monkeypatch):
    chance = random.Random(6)
    for length in (30, 64, 65, 150):
        turns = made_up_turns(chance, length)
        whole = cheapest_edits(turns)
        for stretch in (1, 2, 7, STRETCH):
            monkeypatch.setattr(repair, "STRETCH", stretch)
            assert plan_edits(turns) == whole


def test_faults_and_repaired_turns():
    # Made-up turns.
    rows = [("system", "Be kind."), ("user", "Hi!"), ("user", "Hi!"), ("tool", "Found it."), ("assistant", " \n"),
            ("user", "And then"), ("assistant", "Done? ")]
    faults = find_faults(rows)
    assert [t.fault for t in faults] == [None, None, "duplicate", None, "blank", "truncated", None]
    cost, letters = plan_edits(faults)
    assert (cost, letters) == (8, "KKDDDDK")
    assert apply_edits(rows[1:2], "KI") == [("user", "Hi!"), ("assistant", "")]


def test_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (2, None, None, None), (2, 5, "user", "Why?"),
            (3, 1, "assistant", "No."), (3, 0, "assistant", "So."), (None, 1, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit(1))
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert found.keys() == {1, 2, 3, None}
    assert (found[1].gaps, found[1].cost, found[1].audit) == (2, 0, "KK")
    assert (found[2].gaps, found[2].blank, found[2].audit) == (0, 1, "DD")
    assert (found[3].illegal, found[3].cost, found[3].audit) == (1, 1, "RK")
    assert [tuple(t) for t in found[3].repaired] == [("user", "So."), ("assistant", "No.")]
    report = repair_report(df.where("conv_id = 1"), df)
    assert report.count() == 4 and report.where("audit = '' and cost = 0").count() == 3
    assert repair_report(df, df).where("conv_id is null").first().audit == "D"
    assert repair_conversations(df.limit(0)).count() == 0


def test_long_conversation(spark):
    rows = spark.range(20_000).select(F.lit("long").alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    [row] = repair_conversations(rows).collect()
    assert row.audit == "K" * 20_000 and len(row.repaired) == 20_000
