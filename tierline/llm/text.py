"""Words and hashes of Arrow text columns, computed in numpy without a loop
over words. A word is a run of bytes other than the six ASCII white spaces."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
# White space and all other ASCII characters but letters and digits.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)
# Longer words are hashed one by one, so that one huge word costs no more
# than its own bytes.
LONG_WORD = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> SHIFT)) * MIX
    return values ^ (values >> SHIFT)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``max_bytes`` of text.

    A single longer text comes alone. Null texts become empty.
    """
    for batch in batches:
        index = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(index).cast(pa.large_string()), "")
        batch = batch.set_column(index, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array, and each text's bounds in them."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of some texts; text i has words bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        out = mix(self.lengths.astype(np.uint64))
        left = np.arange(len(out)) if len(out) else np.zeros(0, np.int64)
        for at in range(0, LONG_WORD, 8):
            rest = self.lengths[left] - at
            left, rest = left[rest > 0], rest[rest > 0]
            if not len(left):
                return out
            drop = (8 * (8 - np.minimum(rest, 8))).astype(np.uint64)
            part = (eights[self.starts[left] + at] << drop) >> drop
            out[left] = mix(out[left] ^ part)
        for i in left[self.lengths[left] > LONG_WORD]:
            word = self.data[self.starts[i]:self.starts[i] + self.lengths[i]]
            digest = hashlib.blake2b(word.tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, dtype="<u8")[0]
        return out

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: pa.Array, lower: bool = False, apart: np.ndarray = SPACE) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first.

    ``apart`` tells for each byte whether it separates words.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(data, empty, empty, np.zeros(len(offsets), np.int64))
    if lower:
        data = LOWER[data]
    inside = ~apart[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and their texts.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    before = np.cumsum(runs) - runs
    at = np.arange(len(owner)) - before[owner] + bounds[:-1][owner]
    out = np.zeros(len(owner), np.uint64)
    for k in range(size):
        inside = at + k < bounds[1:][owner]
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))]
        out = np.where(inside, mix(out ^ word) + np.uint64(k + 1), out)
    return out, owner
