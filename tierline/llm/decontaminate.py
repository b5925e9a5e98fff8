"""Find benchmark passages, and paraphrases of them, in training documents.

Benchmark passages and overlapping windows of every document are TF-IDF vectors
of hashed words, with document frequencies of the whole corpus. They are compared
by cosine in two kinds of space:

* The latent space of the corpus (``latent.fit_space``), a distributed randomised SVD,
  finds windows that say the same as a passage in other words.
* Passages are dealt into small groups, and each group's vectors span a space that
  holds every one of them whole. It finds copies, however many items there are.

Windows that are close to a passage, or have most of its weight, are then aligned with
it: the longest common subsequence must cover most of the passage or, for a paraphrase,
half of it together with its answer, the passage's end. Where the latent space finds the
meaning close and the answer's words are too rare to meet by chance, ``REWORDED`` of the
passage is enough beside the answer.

The model that is sent to the tasks is bounded: benchmarks of more than
``ITEMS_AT_ONCE`` items are searched in several rounds.

Items of fewer than ``LEAST_WORDS`` words are too short to compare by parts: they
are found where a document has their whole word sequence. An item of one word is
thus found in every document with that word.

Null and empty texts match nothing. A document has at most one row for each item;
repeated rows are searched one by one. Items that repeat an id count as one item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.latent import BUCKET_BITS, RARE, add_up, buckets_of, fit_space, read_words, unit, word_weights
from tierline.llm.text import NOT_WORD, Words, find_words, shingles, text_slices
from tierline.sources.tables import read_input

DIMENSIONS = 128
ITERATIONS = 2
# Windows are three steps long, so that any passage lies whole in one of them.
STEP, STEPS = 32, 3
PASSAGE_WORDS = STEP * (STEPS - 1)
LEAST_WORDS = 8
COSINE, CONTAINED, LATENT_COSINE = 0.25, 0.5, 0.6
COPIED, PARAPHRASED, REWORDED, ANSWERED = 0.8, 0.5, 0.3, 0.8
ANSWER_WORDS = 8
ITEMS_AT_ONCE = 2_000
# An answer is looked up by its telling words, those of at least this inverse document
# frequency. Theirs must add up to ``EVIDENCE``: chance brings them together in one of exp(20)
# windows.
TELLING, EVIDENCE = 3, 20


class Group(NamedTuple):
    """Passages of at most ``PASSAGE_WORDS`` words, and the space that they span.

    ``basis`` has a row for each of ``buckets``, scaled by the bucket's weight;
    ``vectors`` are the passages' unit vectors in the space, and ``norms`` the
    products of those with a window that holds just the passage.
    """

    items: list
    words: list[np.ndarray]
    buckets: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


class Answers(NamedTuple):
    """All passages by the telling words of their answers.

    Word i stands in the answer of passage ``owners[i]`` and has weight ``weights[i]``; those
    of bucket b are words ``first[b]`` to ``first[b + 1]``. ``meanings`` are the passages' unit
    vectors in ``space``, the latent space of the corpus.
    """

    items: list
    words: list[np.ndarray]
    first: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    meanings: np.ndarray
    space: np.ndarray


def cut_items(rows: pa.Table) -> tuple[list[tuple[int, np.ndarray]], dict[int, dict[int, list]]]:
    """Cut items into passages of even length: item and word hashes of each.

    Short items stay whole: items by the hash of their sequence, by word count.
    """
    words = find_words(rows["text"].combine_chunks().cast(pa.large_string()).fill_null(""), True, NOT_WORD)
    hashes, passages, short = words.hashes(), [], {}
    for item, start, stop in zip(rows["item_id"].to_pylist(), words.bounds[:-1], words.bounds[1:]):
        size = int(stop - start)
        if size >= LEAST_WORDS:
            cut = np.array_split(hashes[start:stop], -(-size // PASSAGE_WORDS))
            passages += [(item, part) for part in cut]
        elif size:
            sequence = int(shingles(hashes[start:stop], np.array([0, size]), size)[0][0])
            short.setdefault(size, {}).setdefault(sequence, []).append(item)
    return passages, short


def list_answers(passages: list[tuple[int, np.ndarray]], weights: np.ndarray, space: np.ndarray) -> Answers:
    items, words = [item for item, _ in passages], [part for _, part in passages]
    owner = np.repeat(np.arange(len(words)), [len(part) for part in words])
    buckets = buckets_of(np.concatenate([*words, np.zeros(0, np.uint64)]))
    rare = weights[buckets] > RARE
    meanings = unit(add_up(space, buckets[rare], owner[rare], len(words)))
    last = np.cumsum([len(part) for part in words])[owner] - np.arange(len(owner)) <= ANSWER_WORDS
    last &= weights[buckets] >= TELLING
    answer = np.unique(buckets[last] * len(words) + owner[last])
    buckets, owners = np.divmod(answer, max(1, len(words)))
    first = np.searchsorted(buckets, np.arange((1 << BUCKET_BITS) + 1))
    return Answers(items, words, first, owners, weights[buckets], meanings, space)


def span(passages: list[tuple[int, np.ndarray]], weights: np.ndarray) -> Group:
    """The space that the passages' own TF-IDF vectors span."""
    items, words = map(list, zip(*passages))
    owner = np.repeat(np.arange(len(words)), [len(part) for part in words])
    buckets, column = np.unique(buckets_of(np.concatenate(words)), return_inverse=True)
    own = weights[buckets].astype(np.float64)
    matrix = np.zeros((len(words), len(buckets)))
    np.add.at(matrix, (owner, column), own[column])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    basis = np.random.default_rng(0).standard_normal((len(buckets), len(words)))
    for _ in range(ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    rare = own > RARE
    alone = np.zeros_like(matrix)
    np.add.at(alone, (owner, column), (own * rare)[column])
    return Group(items, words, buckets[rare], (basis * own[:, None])[rare].astype(np.float32),
                 (matrix @ basis).astype(np.float32), (alone * matrix).sum(axis=1).astype(np.float32))


def common_subsequence(passage: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word of ``passage``, whether a longest common subsequence has it.

    One row of the usual table is an integer whose zero bits mark where the
    length grows; a word costs a few operations on it.
    """
    size, places = len(passage), {}
    for at, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << size) - 1
    row, rows = full, []
    for word in text.tolist():
        if found := row & places.get(word, 0):
            row = ((row + found) | (row - found)) & full
        rows.append(row)
    used, at = np.zeros(size, bool), size - 1
    for i in range(len(rows) - 1, -1, -1):
        # Walk back along the cells where the length last grew.
        while at >= 0 and rows[i] >> at & 1:
            at -= 1
        if at < 0:
            break
        before = rows[i - 1] if i else full
        if before >> at & 1 or (before ^ rows[i]) & ((1 << at + 1) - 1):
            if passage[at] == text[i]:
                used[at] = True
                at -= 1
    return used


class Windows:
    """Overlapping windows of texts: norms, first words and texts of all."""

    def __init__(self, words: Words, hashes: np.ndarray, weights: np.ndarray):
        self.buckets, counts = buckets_of(hashes), np.diff(words.bounds)
        steps = -(-counts // STEP)
        first_step, total = np.cumsum(steps) - steps, int(steps.sum())
        owner = words.owners()
        self.step = first_step[owner] + (np.arange(len(hashes)) - words.bounds[:-1][owner]) // STEP
        self.texts = np.repeat(np.arange(len(counts)), steps)
        self.starts = words.bounds[:-1][self.texts] + (np.arange(total) - first_step[self.texts]) * STEP
        self.norms = np.sqrt(self.join(np.bincount(self.step, weights[self.buckets].astype(np.float64) ** 2, total)))
        rare = weights[self.buckets] > RARE
        self.buckets, self.step = self.buckets[rare], self.step[rare]

    def join(self, sums: np.ndarray) -> np.ndarray:
        """Add to each step's sums those of the next steps in its window."""
        joined = sums.copy()
        for k in range(1, STEPS):
            same = np.flatnonzero(self.texts[k:] == self.texts[:-k])
            joined[same] += sums[same + k]
        return joined

    def products(self, group: Group) -> np.ndarray:
        """Products of all windows with the unit vectors of a group's passages."""
        row_of = np.full(1 << BUCKET_BITS, -1, np.int32)
        row_of[group.buckets] = np.arange(len(group.buckets))
        rows = row_of[self.buckets]
        step, rows = self.step[rows >= 0], rows[rows >= 0]
        sums = add_up(group.basis, rows, step, len(self.texts))
        return self.join(sums @ group.vectors.T)

    def reworded(self, answers: Answers) -> np.ndarray:
        """Pairs (window, passage) that are close in meaning and share the answer's words.

        The words are looked up first, so that only windows with an answer are placed in
        the latent space.
        """
        count = answers.first[self.buckets + 1] - answers.first[self.buckets]
        step = np.repeat(self.step, count)
        word = np.arange(len(step)) + np.repeat(answers.first[self.buckets] - np.cumsum(count) + count, count)
        held = [np.zeros(0, np.int64)]
        for k in range(STEPS):
            same = np.flatnonzero((step >= k) & (self.texts[step - k] == self.texts[step]))
            held.append((step[same] - k) * len(answers.owners) + word[same])
        window, word = np.divmod(np.unique(np.concatenate(held)), max(1, len(answers.owners)))
        pairs, pair = np.unique(window * len(answers.words) + answers.owners[word], return_inverse=True)
        pairs = pairs[np.bincount(pair, answers.weights[word], len(pairs)) >= EVIDENCE]
        window, passage = np.divmod(pairs, max(1, len(answers.words)))
        last = np.minimum(window + STEPS, np.searchsorted(self.texts, self.texts[window], "right"))
        start, stop = np.searchsorted(self.step, window), np.searchsorted(self.step, last)
        size = stop - start
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        meanings = unit(add_up(answers.space, self.buckets[at], np.repeat(np.arange(len(pairs)), size), len(pairs)))
        close = (meanings * answers.meanings[passage]).sum(axis=1) >= LATENT_COSINE
        return np.stack([window[close], passage[close]], axis=1)


def search(docs: DataFrame, weights: np.ndarray, answers: Answers, groups: list[Group],
           short: dict[int, dict[int, list]]) -> DataFrame:
    """Documents (doc_id, text) that hold a passage or short item: one row for each item.

    Short items have no cosine, and passages that only the latent space finds have 0.
    """
    model = docs.sparkSession.sparkContext.broadcast((weights, answers, groups, short))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, answers, groups, short = model.value
        for part in text_slices(batches):
            words = find_words(part.column("text"), lower=True, apart=NOT_WORD)
            hashes, best = words.hashes(), {}
            windows = Windows(words, hashes, weights)

            def align(window: int, item: int, passage: np.ndarray, least: float, cosine: float | None) -> None:
                text, start = int(windows.texts[window]), windows.starts[window]
                used = common_subsequence(passage, hashes[start:min(start + STEP * STEPS, words.bounds[text + 1])])
                share, answer = float(used.mean()), float(used[-ANSWER_WORDS:].mean())
                if share >= COPIED or share >= least and answer >= ANSWERED:
                    found = (share, answer, cosine)
                    best[text, item] = max(best.get((text, item), found), found)

            for group in groups:
                products = windows.products(group)
                cosines = products / np.maximum(windows.norms, 1e-9)[:, None]
                # Less a rounding error, as passages of common words only have norm 0.
                near = (cosines >= COSINE) | (products >= CONTAINED * group.norms - 1e-4)
                for window, passage in np.argwhere(near).tolist():
                    align(window, group.items[passage], group.words[passage], PARAPHRASED, float(cosines[window, passage]))
            for window, passage in windows.reworded(answers).tolist():
                align(window, answers.items[passage], answers.words[passage], REWORDED, 0.0)
            for size, items in short.items():
                sequences, owners = shingles(hashes, words.bounds, size)
                at = np.flatnonzero(np.isin(sequences, np.array(list(items), np.uint64)))
                for text, sequence in set(zip(owners[at].tolist(), sequences[at].tolist())):
                    best |= {(text, item): (1.0, 1.0, None) for item in items[sequence]}
            if best:
                found_in, items = zip(*best)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(found_in)), pa.array(items, pa.int64()),
                     *[pa.array(v, pa.float64()) for v in zip(*best.values())]], schema.names)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("item_id", T.LongType())]
                          + [T.StructField(n, T.DoubleType()) for n in ("common_share", "answer_share", "cosine")])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (item_id, text).

    ``dimensions`` is the most that a group's space has, and the most passages in it.
    """
    context, words = docs.sparkSession.sparkContext, read_words(docs)
    weights, texts = word_weights(words)
    space, sent = fit_space(words, weights, texts), context.broadcast(weights)
    rounds = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = []
    for number in range(rounds):
        part = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == number)
        passages, short = cut_items(part.toArrow())
        count = -(-len(passages) // dimensions)
        dealt = [passages[i::count] for i in range(count)]
        groups = context.parallelize(dealt, max(1, count)).map(lambda own: span(own, sent.value)).collect()
        found.append(search(docs, weights, list_answers(passages, weights, space), groups, short))
    return reduce(DataFrame.unionByName, found)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the item."""
    return find_leaks(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
