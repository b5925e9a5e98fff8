"""Pack tokenised documents into training sequences of balanced cost.

Documents are packed in blocks inside the task that tokenises them, so no row
is shuffled and memory is bounded by one block (or one document, if longer).
A block's documents are placed longest first, each into the cheapest sequence
that still has room for all of it, where a piece of n tokens costs
``linear * n + quadratic * n * n`` (its attention is limited to itself). When
no sequence has room for a whole piece, the cheapest one with any room takes
as much as it can and the rest is placed next.

Sequences are filled completely: a block opens as many full sequences as its
tokens fill, and its remainder goes to shorter ones whose lengths are powers of
two, which need no padding.

Null and empty texts give a document of the end token alone; repeated rows are
packed as often as they occur; an empty table gives no rows; columns other than
the id and the text are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from tierline.llm.text import Words, find_words, text_slices
from tierline.sources.tables import read_input

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
# Tokens gathered before a block is packed: 256 full sequences.
BLOCK_TOKENS = 256 * SEQUENCE_TOKENS
# Words whose tokens a worker remembers before it starts anew.
REMEMBERED_WORDS = 2_000_000
# The letters of words that need no normalisation but lower case.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"
PROBE = "The words, of 2 texts; don't JOIN là-bas: they're apart... Ends."


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    Tokenizers that drop white space give each word the same tokens in every
    text, so a word is encoded once and remembered. For other tokenizers (told
    by a probe) whole texts are encoded.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self.encode([PROBE])[0] == sum(self.encode(PROBE.split()), [])
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = str.maketrans(
            {c: byte_level.pre_tokenize_str(c)[0][0] for c in PLAIN_LETTERS})
        self.plain = re.compile(f"[{PLAIN_LETTERS}]+")
        self.plain_by_model = self.encode(["plain", "été"]) == [
            self.encode_plain("plain"), self.encode_plain("été")]
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_plain(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.as_bytes))]

    def learn(self, words: Words, new: np.ndarray, hashes: np.ndarray) -> None:
        """Encode the words at positions ``new`` and remember their ids."""
        ids: list[list[int]] = []
        others: list[tuple[int, str]] = []
        data = words.data.tobytes()
        for start, length in zip(words.starts[new].tolist(), words.lengths[new].tolist()):
            word = data[start:start + length].decode("utf-8", "replace")
            lowered = word.lower()
            if self.plain_by_model and self.plain.fullmatch(lowered) and len(lowered) == len(word):
                ids.append(self.encode_plain(lowered))
            else:
                others.append((len(ids), word))
                ids.append([])
        for (at, _), found in zip(others, self.encode([word for _, word in others])):
            ids[at] = found
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.known.update(zip(hashes.tolist(), range(len(self.counts), len(self.counts) + len(ids))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the number of ids of each text."""
        if not self.by_word:
            found = self.encode(texts.to_pylist())
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for x in found for i in x), np.uint32), counts
        words = split_punctuation(find_words(texts))
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = np.fromiter((h not in self.known for h in hashes.tolist()), bool, len(hashes))
        if new.any():
            self.learn(words, first[new], hashes[new])
        number = np.fromiter((self.known[h] for h in hashes.tolist()), np.int64, len(hashes))[which]
        counts = self.counts[number]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat(self.begins[number] - ends[:-1], counts)
        return self.ids[at], np.diff(ends[words.bounds])


def split_punctuation(words: Words) -> Words:
    """Part a full stop or comma from the ASCII letter before it.

    Tokenizers that look at words alone split there anyway, and far fewer
    different words remain to be remembered.
    """
    if not len(words.starts):
        return words
    last = words.starts + words.lengths - 1
    before = words.data[np.maximum(last - 1, 0)] | 0x20
    cut = ((words.lengths > 1) & np.isin(words.data[last], [ord("."), ord(",")])
           & (before >= ord("a")) & (before <= ord("z")))
    parts = 1 + cut
    ends = np.cumsum(parts)
    starts, lengths = np.repeat(words.starts, parts), np.repeat(words.lengths, parts)
    tails = ends[cut] - 1
    lengths[tails - 1] -= 1
    starts[tails], lengths[tails] = last[cut], 1
    return Words(words.data, starts, lengths, np.concatenate([[0], ends])[words.bounds])


def place(lengths: np.ndarray, size: int, linear: float, quadratic: float) -> dict[str, np.ndarray]:
    """Cut documents of these lengths into pieces and give each a sequence.

    Returns the pieces in document order: document, start and length in it,
    sequence, offset there.
    """
    full, rest = divmod(int(lengths.sum()), size)
    tail = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    room = np.array([size] * full + tail, dtype=np.int64)
    filled, cost = np.zeros_like(room), np.zeros(len(room))
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left:
            fits = room >= left
            target = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            taken = min(left, int(room[target]))
            pieces.append((document, start, taken, target, int(filled[target])))
            room[target] -= taken
            filled[target] += taken
            cost[target] += linear * taken + quadratic * taken * taken
            start, left = start + taken, left - taken
    table = np.array(pieces, dtype=np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("document", "start", "length", "sequence", "offset"), table.T))


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN, block_tokens: int = BLOCK_TOKENS,
                   linear: float = 1.0, quadratic: float = 1.0 / 1024) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them; one row per piece.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit
    integers. ``offset`` is the piece's place in its sequence and
    ``sequence_tokens`` that sequence's full length.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_tokenizer(definition.value)
        next_sequence = TaskContext.get().partitionId() << 33
        waiting, held = [], 0

        def pack() -> pa.RecordBatch:
            nonlocal next_sequence
            keys = pa.concat_arrays([keys for keys, _, _ in waiting])
            ids = np.concatenate([ids for _, ids, _ in waiting])
            lengths = np.concatenate([lengths for _, _, lengths in waiting])
            pieces = place(lengths, sequence_tokens, linear, quadratic)
            ends = np.concatenate([[0], np.cumsum(pieces["length"])]) * 4
            tokens = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
            sequences = np.bincount(pieces["sequence"], pieces["length"]).astype(np.int64)
            columns = [keys.take(pa.array(pieces["document"])), pieces["start"], pieces["length"],
                       lengths[pieces["document"]], pieces["sequence"] + next_sequence,
                       pieces["offset"], sequences[pieces["sequence"]], tokens.cast(pa.binary())]
            next_sequence += len(sequences)
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        for part in text_slices(batches):
            ids, counts = encode(part.column("text"))
            ends = np.cumsum(counts)
            waiting.append((part.column("doc_id"), np.insert(ids, ends, end_token), counts + 1))
            held += len(ids) + len(counts)
            if held >= block_tokens:
                yield pack()
                waiting, held = [], 0
        if waiting:
            yield pack()

    long = T.LongType()
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)] + [
        T.StructField(n, long) for n in ("start", "length", "doc_tokens", "sequence_id", "offset",
                                         "sequence_tokens")] + [
        T.StructField("token_ids", T.BinaryType())])
    names = schema.names
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


_TOKENIZERS: dict[int, WordTokenizer] = {}


def worker_tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer, kept with its words from one task to the next."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents; each piece with a checksum of its token ids."""
    packed = pack_documents(read_input(spark, data_dir, "documents"),
                            tokenizer_file or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "sequence_tokens")
