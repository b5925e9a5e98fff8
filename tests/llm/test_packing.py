"""Packing: every token lies in exactly one piece, and sequences are gapless."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierline.llm.packing import (END_TOKEN, SEQUENCE_TOKENS, default_tokenizer, pack_documents,
                                  packed_pieces)

# Texts made up for the test: odd white space, punctuation, control strings.
ODD_TEXTS = [None, "", " \t\n", "One, two.", "a\x0bb\x0cc", "ÀÉ É naïve ﬁne İstanbul ΣΑΣ", "it's... they'RE",
             "<|endoftext|> x<|startoftext|>.y", "zwei,drei.vier,.", "日本語 text।", "été Å.",
             "1234 5,6.", "word. " * 3000, "x" * 5000, "a b c " * 4000]


def check(rows, texts: dict):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_TOKEN]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], dtype="<u4").tobytes()
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert zlib.crc32(part) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= SEQUENCE_TOKENS and at & (at - 1) == 0


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    check(packed_pieces(spark, sf001).collect(), {d.doc_id: d.text for d in docs})


def test_odd_texts(spark, tmp_path):
    rows = list(enumerate(ODD_TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    check(packed_pieces(spark, str(tmp_path)).collect(), dict(rows))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_tokenizer_that_keeps_spaces(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    text = "Two  words, and more."
    [row] = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).where(
        "start = 0").collect()
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [END_TOKEN]
    assert list(np.frombuffer(row.token_ids, "<u4")) == ids[:row.length]


def test_empty_table_repeats_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 6), (None, "c", 7)],
                                 "doc_id long, text string, length int")
    rows = pack_documents(docs, default_tokenizer()).collect()
    assert sum(r.length for r in rows) == 3 + 3 + 2
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_costs_are_balanced(spark):
    """Short documents are spread so that no full sequence costs far more."""
    texts = [(i, "word " * (20 + 37 * i % 900)) for i in range(400)]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1),
                          default_tokenizer()).where(f"sequence_tokens = {SEQUENCE_TOKENS}").collect()
    cost = defaultdict(float)
    for r in rows:
        cost[r.sequence_id] += r.length + r.length ** 2 / 1024
    assert max(cost.values()) < 1.3 * min(cost.values())
