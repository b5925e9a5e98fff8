"""A latent space of a corpus: distributed randomised SVD of its TF-IDF passages.

Words that occur in the same passages point the same way in this space, so a passage is
close to another that says the same in other words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.storage import store
from tierline.llm.text import NOT_WORD, find_words, text_slices

BUCKET_BITS = 16
# Only words rarer than this inverse document frequency count.
RARE = 1
DIMENSIONS = 64
ITERATIONS = 2
PASSAGE_WORDS = 64
# A task's share of the product takes 16 MB, so a task adds up many texts: about so many,
# or more where that gives fewer tasks than ``FITTING_TASKS``.
TEXTS_A_TASK = 50_000
FITTING_TASKS = 8
BLOCKS = 16
# Words that more than one in so many passages has, on average, are multiplied as dense columns.
DENSE = 64
# So many passages' word vectors stay in the processor's cache while they are added.
AT_ONCE = 128


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def add_up(vectors: np.ndarray, rows: np.ndarray, owner: np.ndarray, total: int) -> np.ndarray:
    """Sum the ``vectors`` of ``rows`` for each of ``total`` owners; ``owner`` ascends."""
    sums = np.zeros((total, vectors.shape[1]), np.float32)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for at in range(0, len(starts), AT_ONCE):
        own = starts[at:at + AT_ONCE]
        stop = starts[at + AT_ONCE] if at + AT_ONCE < len(starts) else len(rows)
        sums[owner[own]] = np.add.reduceat(vectors[rows[own[0]:stop]], own - own[0], axis=0)
    return sums


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def read_words(docs: DataFrame) -> DataFrame:
    """The word buckets of all texts, stored so that each text is cut into words once.

    A row has many texts: the buckets of all their words, and each text's number of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=1 << 20):
            words = find_words(part.column("text"), lower=True, apart=NOT_WORD)
            buckets, counts = buckets_of(words.hashes()).astype(np.uint16), np.diff(words.bounds)
            yield pa.record_batch({"buckets": [buckets.tobytes()], "counts": [counts.tobytes()]})
    return store(docs.select("text").mapInArrow(run, "buckets binary, counts binary"), "word_buckets")


def each_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and counts of each row of ``read_words``."""
    for batch in batches:
        for buckets, counts in zip(batch.column("buckets"), batch.column("counts")):
            yield np.frombuffer(buckets.as_buffer(), np.uint16), np.frombuffer(counts.as_buffer(), np.int64)


def word_weights(words: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse document frequency of each bucket over all texts, and the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for buckets, counts in each_part(batches):
            order = np.argsort(buckets, kind="stable")
            buckets, text = buckets[order], np.repeat(np.arange(len(counts)), counts)[order]
            # A bucket's texts ascend, so those that repeat stand side by side.
            first = np.diff(text, prepend=-1) != 0
            first[1:] |= buckets[1:] != buckets[:-1]
            totals[:-1] += np.bincount(buckets[first], minlength=1 << BUCKET_BITS)
            totals[-1] += len(counts)
        found = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": found, "n": totals[found]})
    rows = words.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, totals = rows.toArrow(), np.zeros((1 << BUCKET_BITS) + 1)
    totals[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return np.log((1 + totals[-1]) / (1 + totals[:-1])).astype(np.float32), int(totals[-1])


def multiply(words: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The product A'A B of the texts' matrix A of unit TF-IDF passages with ``basis`` B.

    A one-dimensional ``basis`` has one value for each bucket b, in column b % ``DIMENSIONS``.
    Each task adds up its own texts' share; blocks of its rows are then summed in parallel.
    """
    sent = words.sparkSession.sparkContext.broadcast((weights, (basis.T * weights).T))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, scaled = sent.value
        product, squares = np.zeros((len(weights), DIMENSIONS), np.float32), weights.astype(np.float64) ** 2
        for buckets, counts in each_part(batches):
            pieces = -(-counts // PASSAGE_WORDS)
            # Each passage has ``PASSAGE_WORDS`` words, but a text's last one may have fewer.
            sizes = np.full(pieces.sum(), PASSAGE_WORDS)
            sizes[np.cumsum(pieces)[counts > 0] - 1] -= (pieces * PASSAGE_WORDS - counts)[counts > 0]
            rare = weights[buckets] > RARE
            buckets, passage = buckets[rare], np.repeat(np.arange(len(sizes)), sizes)[rare]
            norms = np.bincount(passage, squares[buckets], len(sizes)).astype(np.float32)
            if scaled.ndim == 1:
                cells = passage * DIMENSIONS + buckets % DIMENSIONS
                projected = np.bincount(cells, scaled[buckets], len(sizes) * DIMENSIONS).astype(np.float32)
                projected = projected.reshape(len(sizes), DIMENSIONS)
            # Words of many passages are columns of a dense matrix, the others are added one by one.
            often = np.flatnonzero(np.bincount(buckets, minlength=len(weights)) * DENSE > len(sizes))
            column = np.full(len(weights), -1)
            column[often] = np.arange(len(often))
            column = column[buckets]
            cells = (passage * len(often) + column)[column >= 0]
            dense = np.bincount(cells, minlength=len(sizes) * len(often)).astype(np.float32)
            dense = dense.reshape(len(sizes), len(often))
            buckets, passage = buckets[column < 0], passage[column < 0]
            if scaled.ndim == 2:
                projected = dense @ scaled[often] + add_up(scaled, buckets, passage, len(sizes))
            projected /= np.maximum(norms, 1e-9)[:, None]
            product[often] += dense.T @ projected
            order = np.argsort(buckets, kind="stable")
            buckets = buckets[order]
            first = np.diff(buckets.astype(np.int32), prepend=-1) != 0
            found = buckets[first]
            product[found] += add_up(projected, passage[order], np.cumsum(first) - 1, len(found))
        product *= weights[:, None]
        yield pa.record_batch({"block": np.arange(BLOCKS), "sums": [b.tobytes() for b in np.split(product, BLOCKS)]})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_py(), np.float32) for p in parts["sums"])
        return pa.table({"block": parts["block"][:1], "sums": [total.tobytes()]})

    schema = "block long, sums binary"
    blocks = words.mapInArrow(run, schema).groupBy("block").applyInArrow(add, schema).toArrow().sort_by("block")
    if not blocks.num_rows:
        return np.zeros((len(weights), DIMENSIONS), np.float32)
    return np.concatenate([np.frombuffer(b.as_py(), np.float32) for b in blocks["sums"]]).reshape(-1, DIMENSIONS)


def fit_space(words: DataFrame, weights: np.ndarray, texts: int) -> np.ndarray:
    """The latent vector of each word bucket, scaled by its weight, fitted on all ``texts`` texts.

    A passage's vector is the sum of those of its rare words.
    """
    dealt = words.coalesce(max(FITTING_TASKS, texts // TEXTS_A_TASK))
    basis = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), 1 << BUCKET_BITS)
    for _ in range(ITERATIONS):
        basis = np.linalg.qr(multiply(dealt, weights, basis))[0]
    return basis * weights[:, None]
