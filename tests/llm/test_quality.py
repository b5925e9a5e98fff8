"""Quality rules against a plain Python count of the same measures."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tierline.llm.quality import THRESHOLDS, document_quality, judge

# Texts made up for the test.
ODD_TEXTS = [None, "", " \n\t ", "a", "a b c a b c", "x x x x x", "a b c d a b c", "#*$ %&| <> \n\n#",
             "line one\nline one\n \n \nline two\nline one", "un mot", "a b\x0bc\x0cd\r\ne", "the " * 4000,
             " ".join(str(i) for i in range(3000))]


def count(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def compare(spark, folder, texts):
    rows = document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == count(texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    return rows


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    rows = compare(spark, sf001, {d.doc_id: d.text for d in docs})
    assert sum(r.kept for r in rows) > 0.7 * sum(not r.base_failed for r in rows)


def test_odd_texts(spark, tmp_path):
    texts = list(enumerate(ODD_TEXTS))
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    compare(spark, str(tmp_path), dict(texts))


def test_every_threshold_can_fail_and_columns_pass_through(spark):
    short = "the of and to in is that was with by".split()
    good = " ".join(f"{short[i % 10]} word{i}" for i in range(60))
    bad = {"length": "the end", "repeated_windows": "the cat sat " * 40,
           "word_length": good + " " + "x" * 2000,
           "symbols": good + " " + "#$%&" * 30, "stop_words": " ".join(f"word{i}" for i in range(80)),
           "repeated_lines": "\n".join([good, "same"] + ["same"] * 5)}
    docs = spark.createDataFrame([("good", good)] + list(bad.items()), "source string, text string")
    found = {r.source: r.failed_rules for r in judge(docs.withColumn("n_words", F.lit(1))).collect()}
    assert {t.name for t in THRESHOLDS} == set(bad)
    assert found["good"] == []
    for name in bad:
        assert name in found[name]
    assert judge(docs.limit(0)).count() == 0
