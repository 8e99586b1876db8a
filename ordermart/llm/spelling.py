"""Spelling variants of words, found with a bidirectional FM-index.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Then one
half of a word occurs unchanged in the other, at the same end. The search matches either half
exactly and goes on across the other half, where it allows one error. It runs on intervals of
suffix ranks over the words and the marks that end them: one index reads the words from their
end, another reads them from their start, so that both halves can come first.

The vocabulary is spread by the letters at a word's start and by those at its end. Near words
share one of the two, so each search needs only the words that were dealt to the same place.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import saved
from ordermart.llm.words import pieces

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word belongs to a near one that occurs so many times as often.
FORM_RATIO = 5
#: Words dealt to one task, about.
BLOCK_WORDS = 10_000
#: Words searched for at once.
QUERY_WORDS = 4096
LETTERS = re.compile("[a-zÀ-ÿ]+")


def lowered(text: str | None) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return (text or "").encode().lower().decode()


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The vocabulary: runs of Latin letters with the number n of their occurrences.

    docs: text. Reads whole texts; a null has no words. A-Z count as a-z. Words with fewer than
    ``least_length`` letters or ``least_count`` occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = Counter()
            for text in piece.column("text"):
                found.update(LETTERS.findall(lowered(text.as_py())))
            kept = {word: n for word, n in found.items() if len(word) >= least_length}
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, each word with a 0 after it, and where words start and their sizes."""
    text = np.frombuffer("".join(word + "\0" for word in words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    size = np.array([len(word) for word in words], dtype=np.int64)
    return text, np.cumsum(size + 1) - size - 1, size


class Index:
    """Suffix ranks of a list of words, each with a mark after it. Searches read words from their end."""

    def __init__(self, words: list[str]):
        text, _, size = _flat(words)
        many, owner = len(words), np.repeat(np.arange(len(words)), size + 1)
        # Marks count as different while suffixes are ranked, so no two suffixes are equal.
        rank, step = np.where(text == 0, owner, text + many), 1
        while True:
            later = np.zeros_like(rank)
            later[:-step] = rank[step:]
            order = np.lexsort((later, rank))
            new = (np.diff(rank[order], prepend=-1) != 0) | (np.diff(later[order], prepend=-1) != 0)
            rank[order] = np.cumsum(new)
            if new.all():
                break
            step *= 2
        before = text[order - 1]
        self.marks, self.alphabet = many, np.unique(text)
        # For each letter, how many suffixes start with a lesser one or, before a rank, come after it.
        smaller = np.searchsorted(np.sort(text), self.alphabet).astype(np.int32)
        self.ranks = np.tile(np.append(smaller, 0).astype(np.int32), (len(text) + 1, 1))
        self.ranks[1:, :-1] += np.cumsum(before[:, None] == self.alphabet, axis=0, dtype=np.int32)
        self.words = owner[order[before == 0]]

    def _letters(self, text: np.ndarray) -> np.ndarray:
        """Columns of ranks for code points; the last column, without suffixes, for unknown ones."""
        at = np.searchsorted(self.alphabet[:-1], text)
        return np.where(self.alphabet[at] == text, at, len(self.alphabet))

    def _longer(self, letter: np.ndarray | int, state: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """Put a letter before all suffixes of the ranks low up to, without, high.

        state: query, low, high. Returns the same for the longer suffixes, where there are any.
        """
        query, low, high = state[0], self.ranks[state[1], letter], self.ranks[state[2], letter]
        some = low < high
        return query[some], low[some], high[some]

    def near(self, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Words with one error before their last ``exact`` letters, which stay as they are.

        Returns places in the searched list and in the index; a pair can occur more than once.
        """
        text, start, size = _flat(words)
        text, exact, found = self._letters(text), np.array(exact), [(np.zeros(0, dtype=np.int64),) * 2]
        right = np.arange(len(words)), np.zeros(len(words), dtype=np.int64), np.full(len(words), self.marks)
        wrong = (np.zeros(0, dtype=np.int64),) * 3
        for done in range(size.max(initial=0) + 1):
            own, left = text[np.maximum(start + size - 1 - done, start)], size > done
            free = tuple(x[exact[right[0]] <= done] for x in right)
            low, high = self.ranks[free[1]], self.ranks[free[2]]
            at, letter = np.nonzero(low[:, 1:] < high[:, 1:])
            added = free[0][at], low[at, letter + 1], high[at, letter + 1]
            wrong = tuple(map(np.concatenate, zip(wrong, added)))
            query, low, _ = self._longer(0, tuple(x[~left[wrong[0]]] for x in wrong))
            found.append((query, self.words[low]))
            replaced = left[added[0]] & (letter + 1 != own[added[0]])
            wrong, right = (tuple(x[left[state[0]]] for x in state) for state in (wrong, right))
            wrong, right = (self._longer(own[state[0]], state) for state in (wrong, right))
            wrong = tuple(map(np.concatenate, zip(wrong, (x[replaced] for x in added), (x[left[free[0]]] for x in free))))
        return tuple(map(np.concatenate, zip(*found)))


class Half:
    """Finds near words whose first halves (side 0) or last halves (side 1) are equal."""

    def __init__(self, side: int, words: list[str]):
        self.side, self.words = side, words
        self.index = Index(self._turned(words))

    def _turned(self, words: list[str]) -> list[str]:
        return words if self.side else [word[::-1] for word in words]

    def pairs(self, words: list[str]) -> pa.RecordBatch:
        halves = [(len(word) + self.side) // 2 for word in words]
        asked, met = self.index.near(self._turned(words), halves)
        both = np.unique(asked * len(self.words) + met)
        columns = ([x[i] for i in y.tolist()] for x, y in ((words, both // len(self.words)), (self.words, both % len(self.words))))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in columns], ["word", "near"])


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """All pairs word, near of words that differ by exactly one letter, in both directions.

    words: word, without nulls, repeats or words shorter than ``least_length``. Where many words
    share their first or last letters, each task indexes a part of them, and all are searched there.
    """
    ends = F.array(F.substring("word", 1, least_length // 2), F.right("word", F.lit(least_length // 2)))
    dealt = saved(words.select("word", F.posexplode(ends).alias("side", "letters")), "ends")
    sizes = saved(dealt.groupBy("side", "letters").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts")), "ends")
    dealt = dealt.join(sizes, ["side", "letters"])
    indexed = dealt.withColumns({"asked": F.lit(False), "part": F.pmod(F.xxhash64("word"), "parts").cast("int")})
    asked = dealt.withColumns({"asked": F.lit(True), "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
    tasks = max(1, math.ceil(words.count() * 2 / BLOCK_WORDS))
    spread = indexed.unionByName(asked).repartition(tasks, "side", "letters", "part")
    spread = spread.sortWithinPartitions("asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ready = ([], []), {}
        for batch in batches:
            asked = ([], [])
            for side, asks, word in zip(*(column.to_pylist() for column in batch.columns)):
                (asked if asks else held)[side].append(word)
            for side, words in enumerate(asked):
                for at in range(0, len(words), QUERY_WORDS):
                    half = ready.get(side) or ready.setdefault(side, Half(side, held[side]))
                    yield half.pairs(words[at : at + QUERY_WORDS])

    return spread.select("side", "asked", "word").mapInArrow(search, "word string, near string").distinct()


def spelling_groups(counts: DataFrame, least_length: int = LEAST_LENGTH, ratio: int = FORM_RATIO) -> DataFrame:
    """Assign each word to the usual spelling that it is a variant of.

    counts: word and n, as from ``word_counts``. A word's form is the most frequent of its near
    words (of equals the first in code-point order), if that occurs at least ``ratio`` times as
    often; its root is reached by following forms. Returns word, form (null if none), root (the word
    itself if it has no form), n, n_near (number of near words) and form_n.
    """
    counts = saved(counts.select("word", "n"), "words")
    pairs = near_words(counts.select("word"), least_length).join(counts.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = F.when(-F.col("best.less") >= F.col("n") * ratio, F.col("best"))
    words = counts.join(near, "word", "left").withColumn("best", known)
    words = saved(words.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")), "words")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form occurs ``ratio`` times as often as the word before, and each pass doubles the steps taken.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = math.log(most / least, ratio) if most else 0
    for _ in range(math.ceil(math.log2(steps + 1))):
        roots = saved(roots, "roots")
        further = roots.toDF("root", "further")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    found = words.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
