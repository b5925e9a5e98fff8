"""Repeated lines against a plain Python version of the same rule."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tierline.llm.repeated_lines import document_lines, drop_repeated_lines, keep_bitmaps

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Lines made up for the test.
LONG = "All rights reserved by nobody in particular, 2024."
OTHER = "ÉCOLE et Straße: une ligne assez longue pour compter ici"


def key(line):
    return line.strip(SPACES).translate(LOWER)


def expected(texts, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines
                if len(holders.get(key(x), ())) < min_docs or doc_id == max(holders[key(x)])]
        out[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def check(spark, folder, texts):
    found = {r.doc_id: tuple(r)[1:] for r in document_lines(spark, folder).collect()}
    assert found == expected(texts)
    return found


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    found = check(spark, sf001, {d.doc_id: d.text for d in docs})
    assert any(dropped for _, dropped, _ in found.values())


def test_odd_texts(spark, tmp_path):
    texts = [None, "", "\n", f"a\n{LONG}\nb", f"{LONG}\n{LONG}\nc\n", f"x\n \t{LONG.upper()}\r\n\n{OTHER}", LONG,
             f"{OTHER}\n{LONG}\n{OTHER}", f"{LONG}\n" * 3000, f"{OTHER.lower()}\nend", OTHER, f" {LONG}",
             f"{OTHER}\n\n", f"q\n{OTHER}\x0b", "y" * 39 + " ", "no repeats"]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path), dict(rows))


def test_other_columns_null_ids_and_repeated_rows(spark):
    rows = [(i, f"{LONG}\nown {i}") for i in range(5)] + [(None, f"{LONG}\nnull"), (4, f"{LONG}\nown 4"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.lit(7) for name in ("version", "zero_runs", "lines", "row", "id", "line", "key")})
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    texts = sorted((str(r.doc_id), r.text or "") for r in result.collect())
    assert texts == sorted([(str(i), f"own {i}") for i in range(4)] + [("None", "null"), ("4", "")]
                           + [("4", f"{LONG}\nown 4")] * 2)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    runs = keep_bitmaps(docs, min_docs=7)
    assert runs.count() == 0
