"""Document fingerprints from a text's most improbable features.

A feature is a window of FEATURE_BYTES bytes. Its rarity is that of its byte entropy in the whole
corpus, counted once and then frozen. The features that are the rarest of their surroundings are
put into a chain of Bloom filters, of at most FILTER_FEATURES features each, and the chain is the
fingerprint. Texts that share passages share features there; likeness is the overlap of their
filters beyond what chance gives, from 0 to 1.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import append
from ordermart.llm.words import STEP, mix, pieces, text_bytes

FEATURE_BYTES = 64
#: Width of the features of texts that are too short for a full neighbourhood.
SHORT_BYTES = 8
#: Windows of so many neighbouring features choose their rarest one.
NEIGHBOURS = 64
#: So many of these windows have to agree on a feature for it to be used.
VOTES = 16
FILTER_FEATURES = 128
FILTER_BITS = 2048
FEATURE_BITS = 5
LEVELS = 1001
#: Below this level lie runs of few characters, which are rare but say little.
LEAST_LEVEL = 100
_UNIT = 1 << 20
_NUMBERS = np.arange(FEATURE_BYTES + 1)
_INFORMATION = np.rint(_NUMBERS * np.log2(np.maximum(_NUMBERS, 1)) * _UNIT).astype(np.int64)
_GAIN = np.diff(_INFORMATION)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Byte entropy of every window of FEATURE_BYTES bytes, from 0 to LEVELS - 1.

    The sum over a window changes with the byte that enters and the one that leaves; both need
    only the number of equal bytes nearby.
    """
    if len(data) < FEATURE_BYTES:
        return np.zeros(0, dtype=np.int64)
    before, after = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for distance in range(1, FEATURE_BYTES):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        before[distance:] += same
        after[:-distance] += same
    total = np.cumsum(_GAIN[before])
    total[FEATURE_BYTES:] -= np.cumsum(_GAIN[after[:-FEATURE_BYTES]])
    entropy = np.log2(FEATURE_BYTES) - total[FEATURE_BYTES - 1 :] / (_UNIT * FEATURE_BYTES)
    return np.rint(entropy / np.log2(FEATURE_BYTES) * (LEVELS - 1)).astype(np.int64)


def _whole(offsets: np.ndarray, size: int, width: int) -> np.ndarray:
    """Whether the ``width`` bytes from each place belong to one text."""
    text_end = np.repeat(offsets[1:], np.diff(offsets))[: max(size - width + 1, 0)]
    return np.arange(len(text_end)) + width <= text_end


def learn_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how seldom it occurs in all texts, 0 for the rarest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, dtype=np.int64)
        for piece in pieces(batches, "text"):
            data, offsets = text_bytes(piece.column("text"))
            seen += np.bincount(entropy_levels(data)[_whole(offsets, len(data), FEATURE_BYTES)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(seen)], ["level", "n"])

    counts = np.zeros(LEVELS)
    for level, n in docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    counts[:LEAST_LEVEL] += counts.sum() + 1
    rank = np.empty(LEVELS, dtype=np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return rank


def _features(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the chosen features, and the text of each, for texts with a full neighbourhood."""
    width = FEATURE_BYTES + NEIGHBOURS - 1
    if len(data) < width:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    levels = entropy_levels(data)
    least, span = rarity[levels] << np.uint64(40) | np.arange(len(levels), dtype=np.uint64), 1
    while span < NEIGHBOURS:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    chosen = (least[_whole(offsets, len(data), width)] & np.uint64((1 << 40) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    votes = np.diff(np.append(first, len(chosen)))
    place = chosen[first]
    text = np.searchsorted(offsets, place, side="right") - 1
    best = np.zeros(len(offsets), dtype=np.int64)
    np.maximum.at(best, text, votes)
    keep = votes >= np.minimum(VOTES, best[text])
    return place[keep], text[keep]


def _hashes(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(data, FEATURE_BYTES)[place].view(np.uint64)
    code = np.zeros(len(place), dtype=np.uint64)
    for i in range(windows.shape[1]):
        code = mix(code * STEP + windows[:, i])
    return code


def _short_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of all windows of SHORT_BYTES bytes; a shorter text is one window, filled with zeros."""
    padded = np.pad(text, (0, max(0, SHORT_BYTES - len(text))))
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, SHORT_BYTES))
    return mix(windows.view(np.uint64)[:, 0] + STEP)


def fingerprint(docs: DataFrame, rarity: np.ndarray, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as a string.

    Equal texts have equal fingerprints under the same ``rarity``. A text shorter than a feature
    and its neighbourhood has all its windows of SHORT_BYTES bytes as features, so that it stays
    like its edited copies; an empty or null text has an empty fingerprint. A column called ``name`` is replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        place, of = _features(data, offsets, rarity)
        codes = _hashes(data, place) if len(place) else np.zeros(0, dtype=np.uint64)
        size = np.diff(offsets)
        short = np.flatnonzero((size > 0) & (size < FEATURE_BYTES + NEIGHBOURS - 1))
        more = [_short_hashes(data[offsets[i] : offsets[i + 1]]) for i in short]
        codes, of = np.concatenate([codes, *more]), np.append(of, np.repeat(short, [len(x) for x in more]))
        order = np.argsort(of, kind="stable")
        codes, of = codes[order], of[order]
        count = np.bincount(of, minlength=len(texts))
        number = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        chain = -(-count // FILTER_FEATURES)
        ends = np.cumsum(chain)
        row = (ends - chain)[of] + number // FILTER_FEATURES
        bits = np.zeros((int(chain.sum()), FILTER_BITS), dtype=bool)
        for i in range(FEATURE_BITS):
            bits[row, (codes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
        packed = np.packbits(bits, axis=1)
        return [pa.array([base64.b64encode(packed[end - n : end].tobytes()).decode() for end, n in zip(ends, chain, strict=True)], pa.string())]

    return append(docs, text, f"{name} string", compute)


def _filters(code: str | None) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(code or ""), dtype=np.uint8).reshape(-1, FILTER_BITS // 8)
    return np.unpackbits(packed, axis=1).astype(np.float32)


def _likeness(a: str | None, b: str | None) -> float:
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    few, many = sorted((_filters(a), _filters(b)), key=len)
    best = np.zeros(len(few), dtype=np.float32)
    for start in range(0, len(many), 1024):
        part = many[start : start + 1024]
        sizes, others = few.sum(axis=1)[:, None], part.sum(axis=1)[None, :]
        chance, most = sizes * others / FILTER_BITS, np.minimum(sizes, others)
        best = np.maximum(best, ((few @ part.T - chance) / np.maximum(most - chance, 1e-6)).max(axis=1))
    return float(np.clip(best, 0, 1).mean())


def likeness(docs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add the likeness of two fingerprint columns, from 0 to 1; that of equal ones is 1.

    Each filter of the shorter chain counts with the one most like it in the other. An empty
    fingerprint is like an empty one only.
    """
    packed = F.concat(F.coalesce(a, F.lit("")), F.lit(" "), F.coalesce(b, F.lit("")))

    def compute(pairs: pa.Array) -> list[pa.Array]:
        return [pa.array([_likeness(*pair.split(" ")) for pair in pairs.to_pylist()], pa.float64())]

    return append(docs.withColumn("_pair", packed), "_pair", f"{name} double", compute).drop("_pair")
