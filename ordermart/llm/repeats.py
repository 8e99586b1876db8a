"""Removal of passages that repeat across documents, by seed and extend.

Seeds are anchors: in every window of WINDOW_WORDS words, the run of ANCHOR_WORDS words with the
smallest hash. Equal windows choose equal anchors, so documents that share a window also share its
anchor, while only about one word in twenty starts one. Anchors that occur in one document alone
are dropped. Around each other anchor the match is extended both ways over all windows that chose
it. Where the surroundings are equal to those in an earlier document, the whole stretch repeats;
where they differ, the windows are compared one by one, which finds the ends of the repeat.

Everything is an aggregate or a join on hashes, so a passage that thousands of documents share
costs as much for each of them as a passage that two share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import saved
from ordermart.llm.words import Spans, Words, as_long, pieces

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
_PLACE_BITS = np.uint64(28)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from minima over spans that double."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _anchors(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        words = Words(piece.column("text"))
        n = len(words.start)
        if n < window:
            continue
        spans = Spans(words.hashes())
        at = np.arange(n - anchor + 1)
        grams = spans.of(at, at + anchor)
        # Ties go to the leftmost, which depends on the words of the window alone.
        least = _sliding_least(grams >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64), window - anchor + 1)
        text = np.repeat(np.arange(piece.num_rows), np.diff(words.first))[: len(least)]
        whole = np.flatnonzero(np.arange(len(least)) + window <= words.first[text + 1])
        if not len(whole):
            continue
        chosen = (least[whole] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        new = np.ones(len(whole), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1] + 1)
        first = whole[new]
        count = np.diff(np.append(np.flatnonzero(new), len(whole)))
        around = spans.of(first, first + count - 1 + window)
        text = text[first]
        row = [piece.column(x).to_numpy()[text] for x in ("key", "rank")]
        columns = [as_long(grams[chosen[new]]), as_long(around), *map(pa.array, row)]
        columns += [pa.array(first - words.first[text]), pa.array(count)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "around", "key", "rank", "first", "count"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the single windows around the anchors listed in column ``open``."""
    for piece in pieces(batches, "text"):
        words = Words(piece.column("text"))
        spans = Spans(words.hashes())
        lists = piece.column("open")
        text = pc.list_parent_indices(lists).to_numpy()
        anchor, first, count = (pc.list_flatten(lists).field(i).to_numpy() for i in range(3))
        which = np.repeat(np.arange(len(count)), count)
        at = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        text = text[which]
        start = at + words.first[text]
        row = [piece.column(x).to_numpy()[text] for x in ("key", "rank")]
        columns = [pa.array(anchor[which]), as_long(spans.of(start, start + window)), *map(pa.array, row), pa.array(at)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "window", "key", "rank", "first"])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        total, removed, kept = [], [], []
        texts = pc.fill_null(piece.column("text"), "").cast(pa.large_binary()).to_pylist()
        for text, ranges in zip(texts, piece.column("ranges"), strict=True):
            words = text.split()
            total.append(len(words))
            if ranges.is_valid:
                first, count = (ranges.values.field(i).to_numpy() for i in range(2))
                edges = np.bincount(first, minlength=len(words) + 1) - np.bincount(
                    first + count - 1 + window, minlength=len(words) + 1
                )
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [piece.column("doc_id"), pa.array(total), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Remove passages of ``window`` words or more that an earlier document holds too.

    docs: doc_id (integer), text; other columns are ignored. A word goes if it lies in a run of
    ``window`` words that also occurs in a document with a smaller doc_id; all runs are judged on
    the given texts. Returns for each row doc_id, n_words, n_removed and kept_text, the other
    words joined by one space. A null text has no words. Rows with equal doc_id don't remove each
    other's words, and a null doc_id counts as larger than any. Words are compared by two 64-bit
    hashes of the run.
    """
    keyed = docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    keyed = keyed.withColumn("rank", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)))
    found = keyed.select("key", "rank", "text").mapInArrow(
        lambda batches: _anchors(batches, window, anchor),
        "anchor long, around long, key long, rank long, first long, count long",
    )
    span = found.groupBy("anchor").agg(
        F.min("rank").alias("low"), F.max("rank").alias("high"), (F.min("around") != F.max("around")).alias("differ")
    )
    # Saved, so that Spark can split a frequent anchor over many tasks when it joins them; it doesn't split a
    # join with an aggregate. The same goes for the earliest windows below.
    span = saved(span.where("low < high").select("anchor", "differ"), "spans")
    shared = saved(found.join(span, "anchor"), "anchors")
    earliest = saved(shared.groupBy("anchor", "around").agg(F.min("rank").alias("earliest")), "earliest")
    judged = shared.join(earliest, ["anchor", "around"])
    repeated = judged.where("earliest < rank").select("key", "first", "count")

    opened = judged.where("earliest = rank and differ").groupBy("key")
    opened = opened.agg(F.collect_set(F.struct("anchor", "first", "count")).alias("open"))
    windows = saved(
        keyed.select("key", "rank", "text").join(opened, "key").mapInArrow(
            lambda batches: _windows(batches, window), "anchor long, window long, key long, rank long, first long"
        ),
        "windows",
    )
    earliest = saved(windows.groupBy("anchor", "window").agg(F.min("rank").alias("earliest")), "earliest")
    single = windows.join(earliest, ["anchor", "window"]).where("earliest < rank")
    single = single.select("key", "first", F.lit(1).cast("long").alias("count"))
    ranges = repeated.union(single).groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("ranges"))
    return keyed.select("key", "doc_id", "text").join(ranges, "key", "left").mapInArrow(
        lambda batches: _kept(batches, window), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    )
