"""Align the tokens of two tokenizers and count which ids stand for one another.

One tokenizer is a byte-level BPE and the other a piece model with byte fallback. Both cut
the same bytes, and wherever a token of each ends, a group ends: ``token_groups`` returns
them. All tokens of a group are linked with each other, and ``count_links`` weighs each
link by the number of documents in the corpus that hold the same two ids linked.

Counting goes through runs. Each task turns a few megabytes of text into one run: the
different pairs of ids, sorted, with their documents. The pairs and their numbers of
documents are partitioned by the last digit of the first id and compressed; a pair that
occurs everywhere has one entry a run, so no id makes a task large. For each part, a heap
merges its runs by first id. Once all runs have passed an id, the totals of its pairs and
the highest of them are known and go back to the runs, which add them up by document.

A part holds all runs' pairs for one digit; raise ``parts`` with the corpus to keep it small.

Null and empty texts have no tokens, nor has a text that one of the tokenizers changes, so
that its tokens don't add up to the text's bytes. Repeated rows count one by one. Strings of
control tokens inside a text are plain text. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tierline.llm.storage import store
from tierline.llm.text import text_slices
from tierline.sources.tables import read_input

# How byte-level BPE cuts a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster of two readers of the byte-level file fails on this much white space in a row.
LONG_GAP = 10_000
# All white space that the pattern above knows.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Characters of words that a worker remembers before it starts anew.
REMEMBERED = 8_000_000
PARTS = 256
RUN_BYTES = 4 << 20
# Ids and documents of a run share 64 bits.
ID_BITS, DOC_BITS = 20, 24
# Links of a group are listed up to this number; larger groups are counted by different ids.
LISTED_LINKS = 4096


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, other bytes for letters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(definition: bytes) -> dict[bytes, int]:
    """Bytes and id of each token of a tokenizer's JSON, without control tokens."""
    content = json.loads(definition)
    control = {t["content"] for t in content["added_tokens"]}
    letters = byte_letters()
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the byte-level vocabulary do not follow the order of its merges")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in control}


def piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Cut(NamedTuple):
    """Tokens of one tokenizer in several texts: ids, and ends in the texts' joined bytes."""

    ids: np.ndarray
    ends: np.ndarray


class Tokenizers:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = byte_level_tokens(byte_level)
        self.first = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.definition = byte_level
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.lengths = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        # Ids as text with what follows them: "," inside a side of a group, "|" or ";" at its end.
        self.names = np.array([f"{i}{mark}".encode() for size, end in (
            (len(self.first_bytes), "|"), (len(self.second_bytes), ";")) for mark in (",", end) for i in range(size)],
            dtype=object)

    def encode_first(self, text: str) -> list[int]:
        """Ids of a text by the byte-level tokenizer."""
        if len(text) < LONG_GAP or not re.search(rf"\s{{{LONG_GAP}}}", text):
            return self.first.encode_ordinary(text)
        tokenizer = Tokenizer.from_str(self.definition.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_second(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids by the piece model, which puts a space before what it is given."""
        found = self.second.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        # It gives nothing for an empty text, so a lone space is looked up.
        lone = [self.second.piece_to_id("▁")]
        return (lone if text == " " else ids if text.startswith(" ") else ids[1:] for text, ids in zip(texts, found))

    def cut(self, texts: list[str]) -> tuple[Cut, Cut, np.ndarray]:
        """Tokens of all texts, and where each text ends (its start, if it has none)."""
        firsts, seconds, sizes = [], [], []
        for text, second in zip(texts, self.encode_second(texts)):
            first = self.encode_first(text)
            data = text.encode()
            same = (b"".join(map(self.first_bytes.__getitem__, first)) == data
                    == b"".join(map(self.second_bytes.__getitem__, second)))
            firsts.append(first if same else [])
            seconds.append(second if same else [])
            sizes.append(len(data) if same else 0)
        cuts = []
        for found, lengths in zip((firsts, seconds), self.lengths):
            ids = np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found)))
            cuts.append(Cut(ids, np.cumsum(lengths[ids])))
        return cuts[0], cuts[1], np.cumsum(sizes)


class Groups:
    """The groups of some texts; group g has first tokens a[g] to a[g + 1], and so on."""

    def __init__(self, first: Cut, second: Cut, text_ends: np.ndarray):
        ends = np.intersect1d(first.ends, second.ends, assume_unique=True)
        self.first, self.second = first, second
        self.a = np.concatenate([[0], np.searchsorted(first.ends, ends, "right")])
        self.b = np.concatenate([[0], np.searchsorted(second.ends, ends, "right")])
        self.texts = np.concatenate([[0], np.searchsorted(ends, text_ends, "right")])
        self.owner = np.repeat(np.arange(len(text_ends)), np.diff(self.texts))

    def written(self, names: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
        """All tokens in the order a1,a2|b1;a3|b2, each as its name with the mark after it."""
        out = np.zeros(len(self.first.ids) + len(self.second.ids), np.int64)
        shift = 0
        for cut, bounds, before, size in ((self.first, self.a, self.b[:-1], sizes[0]),
                                          (self.second, self.b, self.a[1:], sizes[1])):
            codes = cut.ids + shift
            codes[bounds[1:] - 1] += size
            out[np.arange(len(codes)) + np.repeat(before, np.diff(bounds))] = codes
            shift += 2 * size
        return names[out]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Different (first id, second id, text), packed into one number, with how often they are linked."""
        n_a, n_b = np.diff(self.a), np.diff(self.b)
        large = n_a * n_b > LISTED_LINKS
        repeats = np.repeat(np.where(large, 0, n_b), n_a)
        begins = np.repeat(self.b[:-1], n_a)
        at = np.arange(repeats.sum()) + np.repeat(begins - (np.cumsum(repeats) - repeats), repeats)
        owners = np.repeat(np.repeat(self.owner, n_a), repeats)
        found = [np.unique(link_key(np.repeat(self.first.ids, repeats), self.second.ids[at], owners), return_counts=True)]
        for g in np.flatnonzero(large):
            a, times_a = np.unique(self.first.ids[self.a[g]:self.a[g + 1]], return_counts=True)
            b, times_b = np.unique(self.second.ids[self.b[g]:self.b[g + 1]], return_counts=True)
            found.append((link_key(a[:, None], b[None, :], self.owner[g]).ravel(), np.outer(times_a, times_b).ravel()))
        if len(found) == 1:
            return found[0]
        keys, which = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, which, np.concatenate([t for _, t in found]))
        return keys, times


class AlignedWords:
    """Groups of texts, put together from those of their words, which are remembered.

    No token of either tokenizer goes on from a word into the white space after it, so a
    word with the white space before it has the same groups in every text.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.tools = Tokenizers(byte_level, pieces)
        self.word = re.compile(rf"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
        pieces_of = map(self.tools.second.id_to_piece, range(len(self.tools.second_bytes)))
        inner = set(chain.from_iterable(re.sub("^▁+|^.", "", piece) for piece in pieces_of))
        # White space that some piece joins to a word before it; texts that hold it are taken whole.
        self.joining = [c for c in inner if re.match(rf"[▁{SPACES}]", c)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.written: list[bytes] = []
        # Rows: first tokens, second tokens, groups, links, first entry in links, entries there.
        self.counts = np.zeros((6, 0), np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        groups = Groups(*self.tools.cut(words))
        a, b = groups.a[groups.texts], groups.b[groups.texts]
        names = groups.written(self.tools.names, (len(self.tools.first_bytes), len(self.tools.second_bytes)))
        self.written += [b"".join(names[s:e]) for s, e in zip((a + b).tolist(), (a + b)[1:].tolist())]
        n_links = np.bincount(groups.owner, np.diff(groups.a) * np.diff(groups.b), len(words)).astype(np.int64)
        keys, times = groups.links()
        owner = (keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        entries = np.bincount(owner, minlength=len(words))
        self.counts = np.hstack([self.counts, [
            np.diff(a), np.diff(b), np.diff(groups.texts), n_links, len(self.pairs) + np.cumsum(entries) - entries, entries]])
        self.pairs = np.concatenate([self.pairs, (keys >> np.uint64(DOC_BITS)).astype(np.int64)[order]])
        self.times = np.concatenate([self.times, times[order]])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.size += sum(map(len, words))

    def words(self, text: str) -> list[str]:
        if any(c.replace("▁", " ") in text for c in self.joining):
            return [text]
        return self.word.findall(text)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts of each text (tokens, groups, links), digests of their groups, and their links.

        Links are different (first id, second id, text) in one number, sorted, and how often
        each occurs.
        """
        if self.size > REMEMBERED:
            self.forget()
        words = [self.words(" " + text) if text else [] for text in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(words)) if word not in self.known]
        if new:
            self.learn(new)
        numbers = [list(map(self.known.__getitem__, found)) for found in words]
        # A text with a word that a tokenizer changes has no tokens at all.
        numbers = [found if all(map(self.written.__getitem__, found)) else [] for found in numbers]
        digests = [hashlib.sha256(b"".join(map(self.written.__getitem__, found))[:-1]).hexdigest() if found else ""
                   for found in numbers]
        sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
        which = np.fromiter(chain.from_iterable(numbers), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        # A word that a text repeats is taken once, with its number of times.
        words_of_texts, often = np.unique(owner << 32 | which, return_counts=True)
        owner, which = words_of_texts >> 32, words_of_texts & 0xFFFFFFFF
        *totals, begins, entries = self.counts[:, which]
        counts = np.array([np.bincount(owner, often * n, len(texts)) for n in totals]).astype(np.int64)
        at = np.arange(entries.sum()) + np.repeat(begins - (np.cumsum(entries) - entries), entries)
        keys = self.pairs[at].astype(np.uint64) << np.uint64(DOC_BITS) | np.repeat(owner, entries).astype(np.uint64)
        order = np.argsort(keys)
        keys, starts = np.unique(keys[order], return_index=True)
        times = (self.times[at] * np.repeat(often, entries))[order]
        return counts, digests, keys, np.add.reduceat(times, starts) if len(keys) else times


_LOADED: dict[int, AlignedWords] = {}


def load(files: tuple[bytes, bytes]) -> AlignedWords:
    """This worker's tokenizers and words, kept from one task to the next."""
    if hash(files) not in _LOADED:
        _LOADED.clear()
        _LOADED[hash(files)] = AlignedWords(*files)
    return _LOADED[hash(files)]


def link_key(a: np.ndarray, b: np.ndarray, text: np.ndarray) -> np.ndarray:
    return (a << ID_BITS | b).astype(np.uint64) << np.uint64(DOC_BITS) | np.asarray(text).astype(np.uint64)


def squeeze(values: np.ndarray) -> bytes:
    """Compress whole numbers: the smallest type that holds them, equal bytes side by side."""
    small = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    data = small.view(np.uint8).reshape(len(small), small.itemsize).T.tobytes()
    return bytes([small.itemsize]) + zstandard.compress(data, 1)


def expand(data: bytes) -> np.ndarray:
    width = data[0]
    columns = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(columns.T).view(f"<u{width}").ravel().astype(np.int64)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
RUN_TYPE = ", ".join(["run long", "pairs array<binary>", "pair_docs array<binary>", "texts binary", "times binary",
                      *(f"{name} array<long>" for name in COUNTS), "groups_sha256 array<string>"])


def make_runs(docs: DataFrame, byte_level: str, pieces: str, parts: int) -> DataFrame:
    """One row for each few megabytes of ``docs`` (doc_id, text): see the module's text."""
    with open(byte_level, "rb") as one, open(pieces, "rb") as two:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = load(files.value)
        number = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, max_bytes=RUN_BYTES):
            counts, digests, keys, times = tools.align(part.column("text").to_pylist())
            pairs, starts = np.unique(keys >> np.uint64(DOC_BITS), return_index=True)
            pairs, pair_docs = pairs.astype(np.int64), np.diff(np.append(starts, len(keys)))
            order, cuts = by_digit(pairs, parts)
            row = {
                "run": number, "texts": squeeze(keys & np.uint64((1 << DOC_BITS) - 1)), "times": squeeze(times),
                "pairs": [squeeze(np.diff(x, prepend=0)) for x in np.split(pairs[order], cuts)],
                "pair_docs": [squeeze(x) for x in np.split(pair_docs[order], cuts)],
                **dict(zip(COUNTS, counts)), "groups_sha256": digests}
            ids = part.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[name]]) for name in names]
                + [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], [*names, "doc_ids"])
            number += 1

    kind = T.StructType.fromDDL(RUN_TYPE)
    names = kind.names
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, T.StructType([*kind, T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType))]))


def by_digit(pairs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted pairs by part, and where each part but the first starts."""
    digit = (pairs >> ID_BITS) % parts
    order = np.argsort(digit, kind="stable")
    return order, np.searchsorted(digit[order], np.arange(1, parts))


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Corpus-wide counts for the sorted pairs of each run, from (pairs, documents) of all runs.

    A result is twice the count of its pair, plus 1 if no pair of the same first id has more.
    """
    results = [np.zeros(len(pairs), np.int64) for pairs, _ in runs]
    firsts = [np.unique(pairs >> ID_BITS, return_index=True) for pairs, _ in runs]
    bounds = [[*starts.tolist(), len(pairs)] for (_, starts), (pairs, _) in zip(firsts, runs)]
    ids = [a.tolist() for a, _ in firsts]
    heap = [(a[0], i, 0) for i, a in enumerate(ids) if a]
    heapq.heapify(heap)
    while heap:
        current, held = heap[0][0], []
        while heap and heap[0][0] == current:
            _, i, k = heap[0]
            held.append((i, bounds[i][k], bounds[i][k + 1]))
            if k + 1 < len(ids[i]):
                heapq.heapreplace(heap, (ids[i][k + 1], i, k + 1))
            else:
                heapq.heappop(heap)
        _, which = np.unique(np.concatenate([runs[i][0][s:e] for i, s, e in held]), return_inverse=True)
        totals = np.zeros(which.max() + 1, np.int64)
        np.add.at(totals, which, np.concatenate([runs[i][1][s:e] for i, s, e in held]))
        answers = (2 * totals + (totals == totals.max()))[which]
        at = 0
        for i, s, e in held:
            results[i][s:e] = answers[at:at + e - s]
            at += e - s
    return results


def count_pairs(runs: DataFrame) -> DataFrame:
    """Merge each part's runs: run, part and the ``counts`` of its pairs."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers, held = None, [], []

        def finish() -> pa.RecordBatch:
            counts = [squeeze(x) for x in merge_runs(held)]
            return pa.record_batch({"run": pa.array(numbers, pa.int64()), "part": pa.array([part] * len(held), pa.int32()),
                                    "counts": pa.array(counts, pa.binary())})
        for batch in batches:
            for number, new_part, pairs, docs in zip(*(column.to_pylist() for column in batch.columns)):
                if held and new_part != part:
                    yield finish()
                    numbers, held = [], []
                part = new_part
                numbers.append(number)
                held.append((np.cumsum(expand(pairs)), expand(docs)))
        if held:
            yield finish()
    listed = runs.select("run", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("part", "x"))
    return listed.select("run", "part", "x.pairs", "x.pair_docs").repartition("part").sortWithinPartitions("part").mapInArrow(
        merge, "run long, part int, counts binary")


def count_links(docs: DataFrame, byte_level: str, pieces: str, parts: int = PARTS) -> DataFrame:
    """Tokens, groups and links of each document (doc_id, text), with the weight of its links.

    ``n_best`` is the number of links whose pair is in the most documents of all pairs with
    the same first id, ``count_sum`` the sum over all links of their pairs' documents, and
    ``groups_sha256`` a digest of the groups (empty without tokens).
    """
    runs = store(make_runs(docs, byte_level, pieces, parts), "runs")
    counts = count_pairs(runs).groupBy("run").agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("parts"))
    columns = ["doc_ids", *COUNTS, "groups_sha256", "pairs", "pair_docs", "texts", "times"]
    found = runs.select("run", *columns).join(counts, "run").select(*columns, F.col("parts.counts").alias("counts"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in columns[6:] + ["counts"]}
                pairs = np.concatenate([np.cumsum(expand(x)) for x in row["pairs"].as_py()])
                order = np.argsort(pairs)
                docs_of, value = (np.concatenate([expand(x) for x in row[name].as_py()])[order]
                                  for name in ("pair_docs", "counts"))
                value = np.repeat(value, docs_of)
                text, times = expand(row["texts"].as_py()), expand(row["times"].as_py())
                sums = np.zeros((2, len(batch.column("doc_ids")[i])), np.int64)
                np.add.at(sums[0], text, times * (value & 1))
                np.add.at(sums[1], text, times * (value >> 1))
                kept = [batch.column(name)[i].values for name in columns[:6]]
                yield pa.RecordBatch.from_arrays(
                    [*kept[:5], pa.array(sums[0]), pa.array(sums[1]), kept[5]], result.names)

    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        ", ".join(f"{name} long" for name in (*COUNTS, "n_best", "count_sum")) + ", groups_sha256 string")])
    return found.mapInArrow(weigh, result)


def token_groups(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The ids of each document (doc_id, text) by both tokenizers, and where its groups end.

    ``first_ends`` and ``second_ends`` give for each group the number of ids up to its end.
    """
    with open(byte_level, "rb") as one, open(pieces, "rb") as two:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=RUN_BYTES):
            texts = part.column("text").to_pylist()
            groups = Groups(*load(files.value).tools.cut([" " + text if text else "" for text in texts]))
            columns = [part.column("doc_id")]
            for cut, bounds in ((groups.first, groups.a), (groups.second, groups.b)):
                starts = bounds[groups.texts]
                ends = bounds[1:] - np.repeat(starts[:-1], np.diff(groups.texts))
                columns += [pa.ListArray.from_arrays(starts.astype(np.int32), cut.ids.astype(np.int32)),
                            pa.ListArray.from_arrays(groups.texts.astype(np.int32), ends.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, result.names)

    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "first_ids array<int>, first_ends array<int>, second_ids array<int>, second_ends array<int>")])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, result)


def document_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents with the two tokenizers in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_links(read_input(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
