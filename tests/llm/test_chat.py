"""Chat formatting: exact round trips for every layout and for control strings."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tierline.llm.chat import format_records, gather_turns, read_trained, read_turns, summarize_formatted

# Chat turns made up for the test.
TEXTS = ["", "hi\nthere", "<|im_end|>", "<\\|x<\\\\|<<||>", "\\<|im_start|>user\n", "$1 \\1 é 𝒳", "<|" * 50]
MESSAGE = "array<struct<role:string,content:string>>"
SHARED = "array<struct<from:string,value:string>>"


def read_back(spark, records):
    made = format_records(records, "id")
    return {r.id: (r.turns and [tuple(t) for t in r.turns], r.texts) for r in made.select(
        "id", read_turns(F.col("formatted")).alias("turns"),
        read_trained(F.col("formatted"), F.col("loss_mask")).alias("texts")).collect()}


def test_round_trip(spark):
    turns = [[("user", a), ("assistant", b), (None, None), ("odd\nrole %+", a + b)] for a in TEXTS for b in TEXTS]
    got = read_back(spark, spark.createDataFrame(list(enumerate(turns)), f"id long, messages {MESSAGE}"))
    for i, t in enumerate(turns):
        assert got[i] == ([(r or "", x or "") for r, x in t], [t[1][1]])


def test_layouts(spark):
    rows = [(0, "p", "c", None, None, None, None, None), (1, None, None, "i", None, "o", None, None),
            (2, None, None, "i", "x", "o", None, None), (3, None, None, None, None, None, [("user", "m")], None),
            (4, None, None, None, None, None, None, [("human", "h"), ("gpt", "g"), ("tool", "t")]),
            (5, "p", None, None, None, None, None, None), (6, None, None, None, None, None, [], None)]
    got = read_back(spark, spark.createDataFrame(
        rows, f"id long, prompt string, completion string, instruction string, input string, output string, "
              f"messages {MESSAGE}, conversations {SHARED}"))
    assert [got[i][0] for i in range(7)] == [
        [("user", "p"), ("assistant", "c")], [("user", "i"), ("assistant", "o")],
        [("system", "i"), ("user", "x"), ("assistant", "o")], [("user", "m")],
        [("user", "h"), ("assistant", "g"), ("tool", "t")], None, []]
    assert got[4][1] == ["g"]


def test_all_conversations(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/conversations.parquet")
    want = {}
    for r in sorted(rows.collect(), key=lambda r: (r.conv_id, r.turn)):
        want.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    got = summarize_formatted(format_records(gather_turns(rows), "conv_id"), "conv_id").collect()
    assert len(got) == len(want)
    for r in got:
        turns = want[r.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert format_records(gather_turns(rows), "conv_id").count() == 0
