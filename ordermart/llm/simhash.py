"""Near copies by SimHash, found through the words of a covering code.

A fingerprint has 64 bits, and two of them are linked if they differ in at most MOST_BITS. Such a
pair differs in at most one bit in one of its two halves. The anchors of a half are the words of
the Hamming code on its first 31 bits: every value lies within one bit of exactly one of them. A
fingerprint is at home at that anchor and is also sent to all others within two bits, the covering
radius and the bit that may differ. So every pair meets at the home of each of its members, and
fingerprints are compared only within an anchor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components
from ordermart.llm.tables import saved
from ordermart.llm.words import as_long, pieces

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
CHUNK_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CODE_BITS = 31


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a chunk at a time, each with the last words of the one before."""
    start, last = 0, []
    while start < len(text):
        space = _SPACE.search(text, start + CHUNK_BYTES)
        stop = space.start() if space else len(text)
        words = last + text[start:stop].split()
        start = stop
        if len(words) >= SHINGLE_WORDS or start == len(text):
            yield words
            last = words[len(words) - SHINGLE_WORDS + 1 :]
        else:
            last = words


def _fingerprint(text: bytes) -> int:
    set_bits, total = np.zeros(64, dtype=np.int64), 0
    for words in _words(text.lower()):
        if total and len(words) < SHINGLE_WORDS:
            break
        runs = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        set_bits += np.count_nonzero(bits, axis=0)
        total += len(hashes)
    return sum(1 << i for i in np.flatnonzero(set_bits * 2 > total).tolist())


def fingerprints(docs: DataFrame) -> DataFrame:
    """The SimHash of each text: doc_id and fingerprint, the 64 bits as a signed number.

    docs: doc_id, text. A-Z count as a-z, words are separated by spaces and ASCII controls, and
    every run of three words votes with its XXH64 hash, as often as it occurs; a bit is set if more
    than half of the votes have it. A shorter text is one run. Without a word it is 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = piece.column("text").cast(pa.large_binary())
            found = np.array([_fingerprint(text.as_py() or b"") for text in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), as_long(found)], ["doc_id", "fingerprint"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {doc_id}, fingerprint long")


def _half(fingerprint: Column, half: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 32 * half).bitwiseAND(F.lit((1 << _CODE_BITS) - 1))


def _error(value: Column) -> Column:
    """The place, from 1, of the one bit between a value and its nearest code word; 0 if it is one.

    Places whose number has a given bit hold an even number of ones in every code word.
    """
    masks = [sum(1 << (place - 1) for place in range(1, _CODE_BITS + 1) if place >> i & 1) for i in range(5)]
    odd = [F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << i) for i, mask in enumerate(masks)]
    return reduce(lambda a, b: a + b, odd)


def _flip(place: Column) -> Column:
    """The bit at a place, from 1; none for place 0."""
    return F.element_at(F.array(*(F.lit(x).cast("long") for x in (0, *(1 << i for i in range(_CODE_BITS))))), place + 1)


def home_anchor(value: Column) -> Column:
    """The code word within one bit of a value of 31 bits."""
    return value.bitwiseXOR(_flip(_error(value)))


def near_anchors(value: Column) -> Column:
    """All code words within two bits of a value of 31 bits.

    Two flips lead to a code word if their places, combined bit by bit, give the place of the error.
    """
    two = lambda place: _flip(place).bitwiseXOR(_flip(place.bitwiseXOR(_error(value))))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(_CODE_BITS)), lambda place: value.bitwiseXOR(two(place))))


def links(distinct: DataFrame) -> DataFrame:
    """Pairs a < b of different fingerprints that differ in at most MOST_BITS bits.

    distinct: fingerprint, without repeats.
    """
    halves = distinct.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
    value = F.when(F.col("half") == 0, _half(F.col("fingerprint"), 0)).otherwise(_half(F.col("fingerprint"), 1))
    halves = halves.withColumn("value", value)
    home = halves.select("half", home_anchor(F.col("value")).alias("anchor"), F.col("fingerprint").alias("a"))
    near = halves.select("half", F.explode(near_anchors(F.col("value"))).alias("anchor"), F.col("fingerprint").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
    # Spark's size estimate leaves out how many anchors a value is sent to, so it would broadcast them all.
    return home.join(near.hint("merge"), ["half", "anchor"]).where(close).select("a", "b").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """The fingerprint of each document and the group that it can reach over links.

    docs: doc_id, text and any other columns. Returns doc_id, fingerprint (signed) and
    component_id, the smallest doc_id of the group, one row for each row of docs. Equal
    fingerprints are always in one group, those of texts without words included. A null text has no
    words; a null doc_id is never a component_id unless the group has no other. Repeated rows stay.
    """
    marked = saved(fingerprints(docs), "simhash")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    reach = components(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(reach, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = saved(rooted.join(least, "root").select("fingerprint", "component_id"), "simhash")
    return marked.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")
