"""Words of whole Arrow text columns as numpy arrays, with hashes of any run of words.

A word is a longest run of bytes other than space and the five ASCII controls 0x09 to 0x0D, so
UTF-8 characters stay whole. Hashes depend on the words alone, not on their place in the text or
in the batch, which makes them comparable across documents, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PIECE_BYTES = 2 << 20
LONG_WORD = 256
#: An odd number that tells the steps of a series of hashes apart.
STEP = np.uint64(0xD1342543DE82EF95)
_RATIO = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        upto, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            done = upto[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(upto, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array and the offsets of its texts; a null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """The words of a text column.

    start, end: byte offsets of each word; first[i] to first[i + 1]: the words of text i.
    """

    def __init__(self, column: pa.Array):
        self.data, offsets = text_bytes(column)
        inside = ~((self.data == 32) | (self.data - np.uint8(9) < 5))
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(self.data))]
        before[edges], after[edges - 1] = False, False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, from its bytes and length."""
        size = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        blocks = np.lib.stride_tricks.sliding_window_view(padded, 8)
        out = mix(size.astype(np.uint64))
        left, at = np.flatnonzero(size <= LONG_WORD), 0
        while len(left):
            block = blocks[self.start[left] + at].view(np.uint64).ravel()
            unused = np.maximum(8 - (size[left] - at), 0).astype(np.uint64) * np.uint64(8)
            out[left] = mix(out[left] * _RATIO ^ (block << unused))
            at += 8
            left = left[size[left] > at]
        for i in np.flatnonzero(size > LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.end[i]].tobytes())
        return out


class Spans:
    """Hashes of runs of words, each in constant time from running sums."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n + 1, _RATIO, dtype=np.uint64)
        self.undo = np.full(n + 1, _INVERSE, dtype=np.uint64)
        powers[0] = self.undo[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.undo, out=self.undo)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from start up to, but without, end."""
        return mix((self.sums[end] - self.sums[start]) * self.undo[start] + (end - start).astype(np.uint64))


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark knows."""
    return pa.array(values.view(np.int64))
