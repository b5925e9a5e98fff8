"""Leaks against a plain search for whole items, and made-up paraphrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tierline.llm import latent
from tierline.llm.decontaminate import common_subsequence, find_leaks, leaked_documents


def plain(text):
    return " ".join(re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    texts = {d.doc_id: f" {plain(d.text)} " for d in docs}
    want = {(i, b.item_id) for i, text in texts.items() for b in items if f" {plain(b.text)} " in text}
    got = {(r.doc_id, r.item_id): r for r in leaked_documents(spark, sf001).collect()}
    assert want and want <= got.keys()
    assert all(got[k].common_share == 1 for k in want)
    # What else is found shares most of an item with the document.
    assert len(got) <= 1.1 * len(want)


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 14))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        used = common_subsequence(np.array(a), np.array(b))
        assert used.sum() == table[-1][-1]
        left = iter(b)
        assert all(x in left for x, u in zip(a, used) if u)


def test_paraphrases_and_odd_rows(spark):
    """Made-up items and documents: edited items are found, half an item is not."""
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(4000)]
    items = [[rng.choice(vocabulary) for _ in range(n)] for n in [12, 40, 60, 150] * 5]

    def around(words):
        return " ".join([*(rng.choice(vocabulary) for _ in range(200)), *words, *(rng.choice(vocabulary) for _ in range(150))])
    docs, want = [(None, None), (-1, ""), (-2, "word1"), (-3, around([]))], set()
    for i, item in enumerate(items):
        docs.append((i, around(item)))
        docs.append((100 + i, around([w if k >= len(item) - 10 or k % 4 else "other" for k, w in enumerate(item)])))
        docs.append((200 + i, around(item[:len(item) // 3])))
        want |= {(i, i), (100 + i, i)}
    benchmark = [(i, ", ".join(item).upper()) for i, item in enumerate(items)] + [(98, None), (99, "word1 word2")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert {g for g in got if len(items[g[1]]) < 100} == {w for w in want if len(items[w[1]]) < 100}
    assert want <= got
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_all_copies_of_many_items(spark):
    """Made-up benchmark with far more items than a latent space has dimensions."""
    rng = random.Random(7)
    vocabulary = [f"word{i}" for i in range(3000)]
    common = [1 / (i + 5) for i in range(3000)]

    def words(n):
        return rng.choices(vocabulary, common, k=n)
    items = [words(rng.randrange(8, 90)) for _ in range(1200)]
    docs = [(i, " ".join(words(150) + item + words(150))) for i, item in enumerate(items)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(8)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {r.doc_id for r in find_leaks(docs, benchmark).where("doc_id = item_id and common_share = 1").collect()}
    assert found == set(range(len(items)))


def test_copies_in_every_document(spark):
    """Words that all documents share have no weight; their items are found all the same."""
    text = "which of these made up answers is the right one"
    docs = spark.createDataFrame([(i, f"number{i} {text} number{i}") for i in range(3)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert sorted(r.doc_id for r in find_leaks(docs, benchmark).collect()) == [0, 1, 2]


def test_short_items(spark):
    """Made-up short questions are found as whole word sequences only."""
    docs = [(1, "He asked: What is the capital of Peru? Lima."), (2, "what is the big capital of peru"),
            (3, "Who wrote it"), (4, "who wrote"), (5, None), (6, "what is the capital of"), (7, "peru who wrote it who wrote it")]
    items = [(1, "What is the capital of Peru?"), (2, "Who wrote it?"), (3, "who wrote IT"), (4, "..."), (5, None)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2), (3, 3), (7, 2), (7, 3)]
    assert {(r.common_share, r.answer_share, r.cosine) for r in found} == {(1, 1, None)}


def test_reworded_items(spark):
    """Made-up corpus in which each idea has two words. Items said in the other words, with only the
    answer and a few words kept, are found by their meaning; an answer in a text about other ideas isn't."""
    rng = random.Random(3)

    def say(topic, n, form=None):
        ideas = (topic * 30 + rng.randrange(30) for _ in range(n))
        return [f"idea{i}{form or rng.choice('ab')}" for i in ideas]
    docs = [(i, " ".join(say(i % 20, 200))) for i in range(1200)]
    items, want = [], set()
    for i in range(40):
        answer = [f"answer{rng.randrange(3000)}" for _ in range(8)]
        question = say(i % 20, 32, "a")
        other = [w if k % 5 == 0 else w[:-1] + "b" for k, w in enumerate(question)]
        items.append((i, " ".join(question + answer)))
        docs.append((2000 + i, " ".join(say(i % 20, 100) + other + answer + say(i % 20, 100))))
        docs.append((3000 + i, " ".join(say((i + 7) % 20, 150) + answer + say((i + 7) % 20, 100))))
        want.add((2000 + i, i))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(8),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got <= want and len(got) >= 0.9 * len(want)
    # The plain cosine misses many of them.
    assert sum(r.cosine == 0 for r in found) > len(want) / 4


def test_space_of_all_texts(spark):
    """The product adds up every passage of every text, also with made-up texts of odd lengths."""
    rng = random.Random(11)
    texts = [None, "", *(" ".join(rng.choices([f"word{i}" for i in range(500)], k=n)) for n in [1, 63, 64, 65, 200] * 30)]
    words = latent.read_words(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    weights, count = latent.word_weights(words)
    assert count == len(texts)
    passages = [t.split()[i:i + 64] for t in texts if t for i in range(0, len(t.split()), 64)]
    bucket = {w: int(latent.buckets_of(latent.find_words(latent.pa.array([w], latent.pa.large_string())).hashes())[0])
              for p in passages for w in p}
    held = Counter(b for t in texts for b in {bucket[w] for w in (t or "").split()})
    assert all(np.isclose(weights[b], np.log((1 + count) / (1 + held[b]))) for b in range(len(weights)))
    matrix = np.zeros((len(passages), len(weights)), np.float32)
    for row, passage in zip(matrix, passages):
        own = [w for w in passage if weights[bucket[w]] > latent.RARE]
        for w in own:
            row[bucket[w]] += weights[bucket[w]]
        row /= max(1e-9, sum(weights[bucket[w]] ** 2 for w in own) ** 0.5)
    signs = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), len(weights))
    full = np.zeros((len(weights), latent.DIMENSIONS), np.float32)
    full[np.arange(len(weights)), np.arange(len(weights)) % latent.DIMENSIONS] = signs
    want = matrix.T @ (matrix @ full)
    assert np.allclose(latent.multiply(words, weights, signs), want, atol=1e-3)
    assert np.allclose(latent.multiply(words, weights, full), want, atol=1e-3)
