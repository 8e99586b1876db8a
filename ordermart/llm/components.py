"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import saved


def _mark(links: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a step changed them."""
    code = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(code)).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    links: a, b (any sortable type); direction, repeats and links of a node to itself don't
    matter. Returns node, root with one row for each node that has a link to another, the roots
    included. Alternates large-star and small-star steps: every step links nodes to the smallest
    neighbour, by aggregates and joins only, until all links point to a root. A node with very
    many neighbours is never gathered in one row.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _mark(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
