"""Token groups and link counts against a plain Python count over all links."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import product

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm import alignment
from tierline.llm.alignment import Groups, Tokenizers, byte_letters, count_links, document_links, token_groups

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Texts made up for the test: control strings, odd white space, bytes that need a fallback.
ODD_TEXTS = [None, "", " ", "  two  spaces ", "a", "Hello world", "<|endoftext|> and <s>x</s><unk>", "▁ under", "a\x00b",
             "tab\there\r\n\n", "日本語 text।", "é é ﬁ", "👩‍👩‍👧 zzzzzzzzzzz", "x" * 5000, "ab" * 3001, "=-" * 700,
             "the cat sat. " * 500, "Hello world", "  nbsp", "𝔘𝔫𝔦" * 50, "wide" + " " * 20_000 + "gap" + "\n" * 300_000]


def tokens(texts):
    """Ids with their bytes by each tokenizer, cut into groups; nothing where the bytes differ."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = byte_letters()
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        groups = []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            sides, ends = ([], []), [0, 0]
            queues = [list(reversed(a)), list(reversed(b))]
            while queues[0] or queues[1]:
                side = 0 if ends[0] <= ends[1] else 1
                i, data = queues[side].pop()
                sides[side].append(i)
                ends[side] += len(data)
                if ends[0] == ends[1]:
                    groups.append(sides)
                    sides = ([], [])
        yield groups


def expected(texts):
    grouped = list(tokens(texts))
    links = [Counter(pair for a, b in groups for pair in product(a, b)) for groups in grouped]
    docs = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    for groups, found in zip(grouped, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
               sum(n for pair, n in found.items() if docs[pair] == highest[pair[0]]),
               sum(n * docs[pair] for pair, n in found.items()),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_links_of_large_groups(monkeypatch):
    tools = Tokenizers(*(open(name, "rb").read() for name in FILES))
    groups = Groups(*tools.cut([f" {text}" for text in ODD_TEXTS]))
    listed = groups.links()
    monkeypatch.setattr(alignment, "LISTED_LINKS", 1)
    for one, other in zip(listed, groups.links()):
        assert one.tolist() == other.tolist()


def test_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("run", F.lit(1))
    found = {r.doc_id: tuple(r)[1:] for r in count_links(docs.repartition(3), *FILES, parts=5).collect()}
    for i, row in enumerate(expected(ODD_TEXTS)):
        assert found[i] == row, ODD_TEXTS[i]
    assert count_links(docs.limit(0), *FILES).count() == 0


def test_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    found = {r.doc_id: tuple(r)[1:] for r in document_links(spark, sf0001).collect()}
    for doc, row in zip(docs, expected([d.text for d in docs])):
        assert found.pop(doc.doc_id) == row
    assert not found


def test_token_groups(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in token_groups(docs, *FILES).collect()}
    for i, groups in enumerate(tokens(ODD_TEXTS)):
        a = b = 0
        for (first, second), end_a, end_b in zip(groups, found[i].first_ends, found[i].second_ends, strict=True):
            assert (first, second) == (found[i].first_ids[a:end_a], found[i].second_ids[b:end_b])
            a, b = end_a, end_b
