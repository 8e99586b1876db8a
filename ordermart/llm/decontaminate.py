"""Benchmark passages inside training documents, found with an Aho-Corasick automaton.

Questions and answers are cut into windows of WINDOW_WORDS normalised words. One automaton over
all windows, with a number for each word of the benchmark as its alphabet, reads each document
once. It takes about 360 MB for a million windows. Hits are reported as runs of words and as
offsets into the text as it was given.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import append

WINDOW_WORDS = 10
#: Bytes of benchmark text that may be sent to every worker.
MOST_BYTES = 16 << 20
#: Letters, digits and everything beyond ASCII make up words; the rest separates them.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class Passages:
    """The windows of all items. The automaton is built where it is first used, once for each worker."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items, self.window = items, window

    @cached_property
    def _index(self) -> tuple[dict[bytes, int], ahocorasick.Automaton, np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers, automaton, words of each window, and the items of window i from first[i] on."""
        numbers: dict[bytes, int] = {}
        made = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        sizes, windows, owners = array("q"), array("q"), array("q")
        for owner, (_, text) in enumerate(self.items):
            words = tuple(numbers.setdefault(word, len(numbers) + 1) for word in _words(text))
            for i in range(max(len(words) - self.window, 0) + 1 if words else 0):
                key = words[i : i + self.window]
                number = made.get(key, -1)
                if number < 0:
                    number = len(sizes)
                    made.add_word(key, number)
                    sizes.append(len(key))
                windows.append(number)
                owners.append(owner)
        made.make_automaton()
        found = np.array(windows, dtype=np.int64)
        order = np.argsort(found, kind="stable")
        first = np.searchsorted(found[order], np.arange(len(sizes) + 1))
        return numbers, made, np.array(sizes, dtype=np.int64), first, np.array(owners, dtype=np.int64)[order]

    def find(self, words: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """Places of the words inside a window, and the sorted ids of the items met."""
        numbers, automaton, sizes, first, owners = self._index
        met = np.fromiter(automaton.iter(tuple(map(numbers.get, words, repeat(0)))), "q,q") if words and len(sizes) else ()
        if not len(met):
            return np.zeros(0, dtype=np.int64), []
        end, window = met["f0"] + 1, met["f1"]
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, end - sizes[window], 1)
        np.subtract.at(edges, end, 1)
        own = {self.items[i][0] for w in np.unique(window) for i in owners[first[w] : first[w + 1]]}
        return np.flatnonzero(np.cumsum(edges)), sorted(own)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, most_bytes: int = MOST_BYTES) -> DataFrame:
    """Add to each document the benchmark passages that it holds.

    docs: text and any other columns; benchmark: item_id, text. Words are compared with A-Z in
    lower case and without what lies between them. An item shorter than ``window`` words counts
    as a whole. Adds n_words, items (sorted ids of the items met) and hits (start and end of each
    word within a passage, in code points of the text); columns of these names are replaced. A
    null text has no words; an item without words is never met; a null item_id reads as an empty
    string. Repeated rows and items are treated alike. The benchmark is sent to every worker, so
    one of more than ``most_bytes`` of text is refused with a ValueError.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.distinct()
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark holds {size} bytes of text, more than the {most_bytes} that workers may be sent")
    passages = Passages([(item, text.encode()) for item, text in items.collect()], window)
    shared = docs.sparkSession.sparkContext.broadcast(passages)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        total, items, hits = [], [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = _words(text or b"")
            places, met = shared.value.find(words)
            total.append(len(words))
            items.append(met)
            hits.append([])
            if met:
                inside = set(places.tolist())
                found = enumerate(WORD.finditer(text.decode()))
                hits[-1] = [{"start": word.start(), "end": word.end()} for i, word in found if i in inside]
        return [pa.array(total, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(hits, spans)]

    return append(docs, "text", "n_words long, items array<string>, hits array<struct<start:long,end:long>>", compute)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark passage, with the columns of docs."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return benchmark_hits(packed, benchmark).where(F.size("hits") == 0).select("row.*")
