"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to CONTEXT_BYTES bytes with the counts of what
followed them. The length of a text under a language is the sum of its bytes' code lengths: a
byte seen after the longest context costs minus the logarithm of its share, any other byte costs
an escape to the context one byte shorter. The counts are learned once and then frozen, so code
lengths are exact and comparable, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import append
from ordermart.llm.words import pieces, text_bytes

CONTEXT_BYTES = 3
#: About so many bytes of labelled text are learned for each language.
LEARNED_BYTES = 4_000_000
#: Text read at once; each byte of it takes up to a hundred while it is measured.
READ_BYTES = 1 << 18
#: Text of a known language takes far fewer bits for each byte than this.
FOREIGN_BITS = 6.0
UNDETERMINED = "und"
_PAD = " " * CONTEXT_BYTES


def letters(text: str) -> Column:
    """The text in lower case, with one space for anything between letters."""
    return F.concat(F.lit(_PAD), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^\P{L}+|[^\p{L}\p{M}]\P{L}*", " ")))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, and the text it belongs to, padding left out."""
    grams = np.zeros(max(len(data) - CONTEXT_BYTES, 0), dtype=np.uint32)
    for i in range(CONTEXT_BYTES + 1):
        grams = grams << np.uint32(8) | data[i : i + len(grams)]
    size = np.diff(offsets)
    text = np.repeat(np.arange(len(size)), size)
    inside = np.arange(len(data)) - np.repeat(offsets[:-1], size) >= CONTEXT_BYTES
    return grams[np.flatnonzero(inside) - CONTEXT_BYTES], text[inside]


@dataclass(frozen=True)
class Level:
    """Code lengths (nats, a column for each language) after contexts of one length."""

    grams: np.ndarray
    lengths: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class Model:
    languages: list[str]
    levels: list[Level]

    def lengths(self, grams: np.ndarray, level: int | None = None) -> np.ndarray:
        """Code length of the last byte of each gram under every language."""
        level = len(self.levels) - 1 if level is None else level
        if level < 0:
            return np.full((len(grams), len(self.languages)), np.log(256), dtype=np.float32)
        have = self.levels[level]
        row, known = _find(have.grams, grams)
        out = have.lengths[row]
        if not known.all():
            new = grams[~known]
            context, seen = _find(have.contexts, new >> np.uint32(8))
            shorter = self.lengths(new & np.uint32((1 << 8 * level) - 1), level - 1)
            out[~known] = shorter + np.where(seen[:, None], have.escapes[context], 0)
        return out


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def learn(labelled: DataFrame, learned_bytes: int = LEARNED_BYTES) -> Model:
    """Count byte contexts for each language.

    labelled: doc_id, text, lang; rows without lang are ignored. Where a language has more than
    ``learned_bytes`` bytes of text, whole rows are drawn by a hash until about so much remains,
    which bounds the model. Without a row that has both letters and a language, the model knows none.
    """
    labelled = labelled.where("lang is not null").select("lang", F.xxhash64("doc_id", "text").alias("draw"), letters("text").alias("text"))
    sizes = {lang: size for lang, size in labelled.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()}
    share = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, learned_bytes / size)))) if sizes else F.lit(None)
    drawn = labelled.where(F.pmod("draw", F.lit(1_000_000)) < F.lit(1_000_000) * share[F.col("lang")]) if sizes else labelled
    order = {lang: i for i, lang in enumerate(sorted(sizes))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", READ_BYTES * 2):
            grams, text = _grams(*text_bytes(piece.column("text")))
            lang = np.array([order[x] for x in piece.column("lang").to_pylist()], dtype=np.int64)
            both, n = np.unique(lang[text] << 32 | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(both), pa.array(n)], ["gram", "n"])

    counts = drawn.select("lang", "text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    both, n = (counts.column(i).to_numpy() for i in range(2))
    if not len(both):
        return Model([], [])
    return _model(sorted(sizes), both >> 32, (both & 0xFFFFFFFF).astype(np.uint32), n)


def _model(languages: list[str], lang: np.ndarray, grams: np.ndarray, n: np.ndarray) -> Model:
    model = Model(languages, [])
    for level in range(CONTEXT_BYTES + 1):
        short = grams & np.uint32((1 << 8 * (level + 1)) - 1)
        known, at = np.unique(short, return_inverse=True)
        counts = np.zeros((len(known), len(languages)))
        np.add.at(counts, (at, lang), n)
        contexts, of = np.unique(known >> np.uint32(8), return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, of, counts)
        np.add.at(kinds, of, counts > 0)
        # An escape is as likely as there are different bytes after the context; none was, none needed.
        escapes = np.where(total > 0, np.log(np.maximum(total + kinds, 1)) - np.log(np.maximum(kinds, 1)), 0)
        shorter = model.lengths(known & np.uint32((1 << 8 * level) - 1), level - 1)
        seen = np.log(np.maximum(total + kinds, 1))[of] - np.log(np.maximum(counts, 1))
        lengths = np.where(counts > 0, seen, escapes[of] + shorter)
        model.levels.append(Level(known, lengths.astype(np.float32), contexts, escapes.astype(np.float32)))
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add the language of each text.

    docs: text and any other columns. Adds lang_pred (``und`` for a null text or one without a
    letter), score (the probability of that language among the learned ones, 0 for ``und``) and
    bits (code length for each byte of letters); columns of these names are replaced. Reads whole
    texts. Equal texts get equal results. A model that knows no language gives ``und`` to all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        if not known.languages:
            return [pa.array([UNDETERMINED] * len(texts)), *(pa.array(np.zeros(len(texts))) for _ in range(2))]
        grams, text = _grams(*text_bytes(texts))
        lengths = known.lengths(grams)
        total = np.stack([np.bincount(text, lengths[:, i], len(texts)) for i in range(len(known.languages))], axis=1)
        best = total.argmin(axis=1)
        least = total[np.arange(len(texts)), best]
        size = np.bincount(text, minlength=len(texts))
        score = np.where(size > 0, 1 / np.exp(least[:, None] - total).sum(axis=1), 0.0)
        names = np.where(size > 0, np.array(known.languages, dtype=object)[best], UNDETERMINED)
        bits = least / np.maximum(size, 1) / np.log(2)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(bits)]

    frame = docs.withColumn("_letters", letters("text"))
    return append(frame, "_letters", "lang_pred string, score double, bits double", compute, READ_BYTES).drop("_letters")


def in_known_language(docs: DataFrame) -> DataFrame:
    """Keep the documents written in a language that the table's own labels teach.

    docs: doc_id, text, lang and other columns, which are returned unchanged. Documents without a
    letter go, and so do those whose letters are close to random in every learned language. If no
    document is labelled, only those without a letter go.
    """
    model = learn(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    packed = docs.select(F.struct("*").alias("row"), "text")
    told = identify(packed, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits") < FOREIGN_BITS))
    return told.select("row.*")
