"""Near-duplicate documents by DartMinHash over word shingles.

A document is a weighted set: its five-word shingles, each weighing as often as it occurs.
Hashed darts fall on the plane of weight and rank above every shingle, the same darts wherever
that shingle occurs. A document owns the darts below its weights; for each coordinate of the
signature it keeps the owned dart of the lowest rank. Two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity, and only the few darts of low rank are
ever looked at.

Signatures are cut into bands. Documents that share a band are first compared with the band's hub,
the member that shares most bands with others, and with the hub of a longer, stricter band. This
joins most groups of near copies with few comparisons. Then all members of a band that are still
apart are held against each other, so no two documents that share a band are left uncompared. Their
sketches rule most of these pairs out, and never one that is similar enough. Every kept link was
confirmed on the whole texts. Groups are the connected components of links.

Many unlike pages of one template can crowd a band. There, only documents that share one of their
rarest shingles are held against each other. Two similar documents have so many shingles in common
that one of them must be among the rarest of both, so this loses no pair, and text that the whole
template shares brings no pages together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components
from ordermart.llm.tables import saved
from ordermart.llm.words import STEP, Spans, Words, as_long, mix, pieces

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 6
LONG_BAND_ROWS = 9
SKETCH_BITS = 4096
#: Members of a band are held against each other in blocks of about so many.
BLOCK = 128
#: A band is crowded where a block would meet more than so many others.
CROWD = 16
#: Places on which shingles are counted, to tell rare from common ones.
COUNTERS = 1 << 18


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the unit weights of each text, and the text that each belongs to.

    The second occurrence of a shingle in a text is another unit than the first. A text of fewer
    words than a shingle has one, all its words; a text without words has none.
    """
    words = Words(texts)
    at = np.arange(len(words.start))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    end = words.first[text + 1]
    at, text, end = (x[(at + size <= end) | (at == words.first[text])] for x in (at, text, end))
    units = Spans(words.hashes()).of(at, np.minimum(at + size, end))
    own = units ^ mix(text.astype(np.uint64) + STEP)
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), dtype=bool)
    new[1:] = own[order][1:] != own[order][:-1]
    runs = np.flatnonzero(new)
    earlier = np.empty(len(own), dtype=np.uint64)
    earlier[order] = np.arange(len(own)) - np.repeat(runs, np.diff(np.append(runs, len(own))))
    return mix(units + earlier * STEP), text


def signatures(units: np.ndarray, text: np.ndarray, texts: int, size: int, spare: float = 3.0) -> np.ndarray:
    """One row of ``size`` darts for each text; texts without units get zeros.

    Ranks of the darts above a unit are the arrivals of a Poisson process drawn from the unit's
    hash. Ranks are followed up to where about size * (log(size) + spare) darts of a text lie; a
    text for which a coordinate then lacks a dart is done again with twice as many.
    """
    weight = np.bincount(text, minlength=texts)
    limit = size * (np.log(size) + spare) / np.maximum(weight, 1)
    best, out = np.full(texts * size, np.inf), np.zeros(texts * size, dtype=np.uint64)
    rank, dart = np.zeros(len(units)), units
    while len(dart):
        dart = mix(dart + STEP)
        rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        low = rank <= limit[text]
        rank, dart, text = rank[low], dart[low], text[low]
        slot = text * size + (mix(dart ^ STEP) % np.uint64(size)).astype(np.int64)
        np.minimum.at(best, slot, rank)
        won = best[slot] == rank
        out[slot[won]] = dart[won]
    out, empty = out.reshape(texts, size), np.isinf(best).reshape(texts, size).any(axis=1) & (weight > 0)
    return out, empty


def _all_signatures(units: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    out, again = signatures(units, text, texts, size)
    spare = 3.0
    while again.any():
        spare = 2 * spare + np.log(size)
        mine = again[text]
        more, still = signatures(units[mine], text[mine], texts, size, spare)
        out[again] = more[again]
        again = still
    return out


def band_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Columns band, long_band, node: BANDS rows for each document with a word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            units, text = shingles(piece.column("text"), shingle_words)
            size = BANDS * BAND_ROWS
            found = np.unique(text)
            darts = _all_signatures(units, text, piece.num_rows, size)[found]
            node = piece.column("node").to_numpy()[found]
            for band in range(BANDS):
                key = np.full(len(found), mix(np.array([band], dtype=np.uint64))[0])
                for row in range(LONG_BAND_ROWS):
                    key = mix(key * STEP + darts[:, (band * BAND_ROWS + row) % size])
                    if row == BAND_ROWS - 1:
                        short = key
                yield pa.RecordBatch.from_arrays([as_long(short), as_long(key), pa.array(node)], ["band", "long_band", "node"])

    return docs.select("node", "text").mapInArrow(rows, "band long, long_band long, node long")


def _similar(pairs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Keep the pairs whose texts reach the weighted Jaccard similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half in pieces(batches, "text_a"):
            for piece in pieces(iter([half]), "text_b"):
                (a, of_a), (b, of_b) = (shingles(piece.column(x), shingle_words) for x in ("text_a", "text_b"))
                a, b = (x ^ mix(of.astype(np.uint64)) for x, of in ((a, of_a), (b, of_b)))
                n = piece.num_rows
                both = np.bincount(of_a[np.isin(a, b)], minlength=n)
                either = np.bincount(of_a, minlength=n) + np.bincount(of_b, minlength=n) - both
                keep = pa.array(both >= similarity * np.maximum(either, 1))
                yield piece.select(["a", "b"]).filter(keep)

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _candidates(bands: DataFrame) -> DataFrame:
    """Pairs a > b of a document and the hub of a band or long band that it shares."""
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
    shared = shared.where("low <> high").select("band", "size")
    members = saved(bands.join(shared, "band").distinct(), "members")
    central = members.groupBy("node").agg(F.sum("size").alias("shares"))
    members = members.join(central, "node")
    pairs = []
    for key in ("band", "long_band"):
        hubs = members.groupBy(key).agg(F.max(F.struct("shares", "node")).alias("hub")).select(key, "hub.node")
        pairs.append(members.select(key, F.col("node").alias("a")).join(hubs, key).select("a", F.col("node").alias("b")))
    pairs = pairs[0].union(pairs[1]).where("a <> b")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Columns node, weight and sketch, the parity of the number of units at each of its bits.

    A unit that only one of two texts has changes one bit, so sketches differ in at most as many
    bits as the texts differ in units.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            units, text = shingles(piece.column("text"), shingle_words)
            bits = np.zeros((piece.num_rows, SKETCH_BITS // 64), dtype=np.uint64)
            place = mix(units ^ STEP) % np.uint64(SKETCH_BITS)
            np.bitwise_xor.at(bits, (text, (place // np.uint64(64)).astype(np.int64)), np.uint64(1) << place % np.uint64(64))
            weight = pa.array(np.bincount(text, minlength=piece.num_rows))
            packed = pa.array([row.tobytes() for row in bits], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("node"), weight, packed], ["node", "weight", "sketch"])

    return texts.select("node", "text").mapInArrow(rows, "node long, weight long, sketch binary")


def _commonness(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many units of all texts fall on each of COUNTERS places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for piece in pieces(batches, "text"):
            units, _ = shingles(piece.column("text"), shingle_words)
            total += np.bincount((units % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "units"])

    counts = texts.select("text").mapInArrow(count, "place long, units long").groupBy("place").agg(F.sum("units").alias("units"))
    found, total = counts.toArrow(), np.zeros(COUNTERS, dtype=np.int64)
    total[found.column("place").to_numpy()] = found.column("units").to_numpy()
    return total


def rarest(units: np.ndarray, text: np.ndarray, common: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rarest units of each text, and which of them lead.

    Of two texts that reach the similarity, the one with fewer units shares one of its leading units
    with the rarest units of the other. This holds for any order of units that all texts follow.
    """
    order = np.lexsort((units, common[(units % np.uint64(len(common))).astype(np.int64)], text))
    weight = np.bincount(text)
    place = np.arange(len(units)) - (np.cumsum(weight) - weight)[text[order]]
    weight = weight[text[order]]
    # The small amount keeps rounding from asking for one shared unit too many.
    allowed = weight - np.ceil(similarity * weight - 1e-6)
    leading = weight - np.ceil(2 * similarity / (1 + similarity) * weight - 1e-6)
    kept = place <= allowed
    return order[kept], (place <= leading)[kept]


def _rare_units(texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Columns band (a rare unit), node and leads for each of the rarest units of each text."""
    common = texts.sparkSession.sparkContext.broadcast(_commonness(texts, shingle_words))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            units, text = shingles(piece.column("text"), shingle_words)
            at, leads = rarest(units, text, common.value, similarity)
            node = piece.column("node").take(pa.array(text[at]))
            yield pa.RecordBatch.from_arrays([as_long(units[at]), node, pa.array(leads)], ["band", "node", "leads"])

    return texts.select("node", "text").mapInArrow(rows, "band long, node long, leads boolean")


def _mixed(members: DataFrame) -> DataFrame:
    """The members of bands with several roots, with the blocks they are dealt to.

    members: band, node, root, leads. Adds owner (the root, where it has many members in the band),
    blocks (how many its members, or those without an owner, fill) and crowded. Bands in which
    nobody leads are left out.
    """
    groups = members.groupBy("band", "root").agg(F.count("*").alias("size"), F.max("leads").alias("leads"))
    large = F.col("size") >= BLOCK
    own, others = F.ceil(F.when(large, F.col("size")) / BLOCK), F.sum(F.when(~large, F.col("size")))
    bands = groups.groupBy("band").agg(
        F.count("*").alias("roots"),
        F.max("leads").alias("led"),
        others.alias("others"),
        (F.coalesce(F.sum(own), F.lit(0)) + F.coalesce(F.ceil(others / BLOCK), F.lit(0))).alias("all"),
        F.coalesce(F.sum(own * own), F.lit(0)).alias("alone"),
    )
    bands = bands.where("roots > 1 and led").withColumn("crowded", F.expr(f"all * all - alone > {CROWD} * all"))
    blocks = F.ceil(F.when(large, F.col("size")).otherwise(F.col("others")) / BLOCK)
    groups = groups.join(bands.drop("led"), "band")
    groups = groups.select("band", "root", F.when(large, F.col("root")).alias("owner"), blocks.alias("blocks"), "crowded")
    return members.join(groups, ["band", "root"])


def _apart(bands: DataFrame, roots: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Pairs a > b that share a band but no root and whose sketches allow the similarity.

    The members of a root with many documents in a band have blocks of their own, which are only held
    against other blocks. So a large group costs little where few documents are apart from it. The
    members of crowded bands meet by their rarest units instead.
    """

    def rooted(members: DataFrame) -> DataFrame:
        return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    members = saved(rooted(bands.select("band", "node").distinct().withColumn("leads", F.lit(True))), "members")
    members = saved(_mixed(members), "mixed")
    crowd = members.where("crowded").select("node").distinct()
    if not crowd.isEmpty():
        rare = _rare_units(saved(texts.join(crowd, "node", "left_semi"), "crowd"), shingle_words, similarity)
        members = saved(members.where("not crowded").unionByName(_mixed(saved(rooted(rare), "rare"))), "mixed")
    sketches = _sketches(texts.join(members.select("node").distinct(), "node", "left_semi"), shingle_words)
    block = F.xxhash64("owner", "leads", F.pmod(F.hash("node"), "blocks"))
    members = members.join(saved(sketches, "sketches"), "node").withColumn("block", block)
    lists = F.collect_list(F.struct("node", "root", "weight", "sketch")).alias("members")
    blocks = saved(members.groupBy("band", "owner", "leads", "block").agg(lists), "blocks")
    first, second = (
        blocks.select("band", F.col("owner").alias(f"owner_{x}"), F.col("leads").alias(f"leads_{x}"), F.col("block").alias(x))
        for x in "ij"
    )
    held = first.join(second, "band").where("i <= j and (leads_i or leads_j) and coalesce(owner_i <> owner_j, true)")
    held = held.select("band", "i", "j")
    left, right = (blocks.select("band", F.col("block").alias(x), F.col("members").alias(side)) for x, side in (("i", "left"), ("j", "right")))

    def columns(block: pa.Array) -> tuple[np.ndarray, ...]:
        node, root, weight, sketch = block.flatten()
        bits = np.frombuffer(b"".join(sketch.to_pylist()), dtype=np.uint64).reshape(len(node), -1)
        return node.to_numpy(), root.to_numpy(), weight.to_numpy(), bits

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                a, root_a, weight_a, bits_a = columns(left.values)
                b, root_b, weight_b, bits_b = columns(right.values)
                for i in range(len(a)):
                    both = weight_a[i] + weight_b
                    differ = np.bitwise_count(bits_a[i] ^ bits_b).sum(axis=1, dtype=np.int64)
                    differ = np.maximum(differ, np.abs(weight_a[i] - weight_b))
                    near = b[(root_b != root_a[i]) & (both - differ >= similarity * (both + differ))]
                    if len(near):
                        found = [np.maximum(a[i], near), np.minimum(a[i], near)]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    joined = held.join(left, ["band", "i"]).join(right, ["band", "j"]).select("left", "right")
    return joined.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """The group of near copies that each document belongs to.

    docs: doc_id, text; other columns are ignored. Returns one row for each row of docs: doc_id,
    node (hash of the text), root (the smallest node of the group, which tells groups apart even where
    ids repeat or are null), class_id (the smallest doc_id of the group), class_size (its rows).
    Equal texts share a group, and a null text equals an empty one. Documents are linked when the
    weighted Jaccard similarity of their shingles reaches ``similarity``. Texts are told apart by
    64-bit hashes. An empty table gives an empty result; a null doc_id counts as the largest.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    bands = saved(band_rows(keyed, shingle_words), "bands")
    pairs = saved(_candidates(bands), "pairs")
    nodes = keyed.select("doc_id", "node")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # One row stands for all copies of a text, so that a text is joined once however often it occurs.
    one = nodes.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    one = one.withColumnRenamed("node", "copied")
    texts = keyed.join(one, (F.col("node") == F.col("copied")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    texts = texts.select("node", "text")
    texts = saved(texts.dropDuplicates(["node"]), "texts")
    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    links = saved(_similar(pairs.join(a, "a").join(b, "b"), shingle_words, similarity), "links")
    rest = saved(_apart(bands, components(links), texts, shingle_words, similarity).join(pairs, ["a", "b"], "left_anti"), "rest")
    roots = components(links.union(_similar(rest.join(a, "a").join(b, "b"), shingle_words, similarity)))
    placed = nodes.join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(classes, "root").select("doc_id", "node", "root", "class_id", "class_size")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Returns the columns and types of docs. Rows that repeat a document, id and text alike, count
    as copies of it.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node"))
    kept = near_duplicates(docs).groupBy("root").agg(first.alias("first"))
    kept = kept.select(F.col("first.node").alias("kept"), F.col("first.doc_id").alias("id"))
    # Packed, columns of docs can't clash with those added here.
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    one = packed.join(kept, (F.col("node") == F.col("kept")) & F.col("row.doc_id").eqNullSafe(F.col("id")))
    return one.dropDuplicates(["kept", "id"]).select("row.*")
