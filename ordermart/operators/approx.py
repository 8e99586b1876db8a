"""Approximate aggregates for very large order volumes, and a reproducible stratified sample.

* Percentiles count values in buckets of one percent of their size: a partial aggregate with a
  bounded number of buckets per group, however many rows the group holds.
* Distinct counts use ``approx_count_distinct`` (HyperLogLog++), also a mergeable sketch.
* Heavy hitters keep one partial count per (map task, key) before the shuffle, so the shuffle
  carries at most one row per restaurant per task; the threshold is applied to the totals.
* The stratified sample ranks orders by a seeded hash and keeps, per stratum, the ``s``
  smallest hashes, where ``s`` is the rounded expected size. The cut-off is located on a 16-bit
  histogram of the hashes (one small row per stratum and histogram cell), so no task ever
  sorts a whole stratum; only the boundary cell of each stratum is ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_percentile_by(df: DataFrame, keys: list[str], value: str, p: float, error: float = 0.01) -> DataFrame:
    """Per group of ``keys``: exact row count and the ``p`` quantile of ``value``.

    Values are counted in buckets whose width is ``error`` of their size, each with its mean. The
    two values around the quantile's rank are then known to that error, and the quantile is
    interpolated between them as in an exact computation. One pass serves groups of every size,
    and a group leaves at most a few thousand buckets. NULL values count as rows only.
    """
    x = F.col(value).cast("double")
    width = F.lit(math.log1p(error))
    bucket = F.signum(x) * F.floor(F.log1p(F.abs(x) * 1000) / width)
    cells = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(x).alias("_values"), F.avg(x).alias("_mean")
    )
    group = Window.partitionBy(*keys)
    upto = F.sum("_values").over(group.orderBy("_bucket"))
    cells = cells.withColumns({"_upto": upto, "_rank": (F.sum("_values").over(group) - 1) * F.lit(p)})

    def at(rank: Column) -> Column:
        inside = (F.col("_upto") > rank) & (F.col("_upto") - F.col("_values") <= rank)
        return F.max(F.when(inside, F.col("_mean")))

    low, high, part = at(F.floor("_rank")), at(F.ceil("_rank")), F.max(F.col("_rank") - F.floor("_rank"))
    return cells.groupBy(*keys).agg(F.sum("_rows").alias("n"), (low + (high - low) * part).alias("quantile"))


def approx_distinct_by(df: DataFrame, keys: list[Column | str], value: str, rsd: float = 0.01) -> DataFrame:
    """Per group: row count and the HyperLogLog++ estimate of distinct ``value``s."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(value, rsd).cast("double").alias("distinct_approx"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counting is a partially aggregated ``groupBy``; the grand total is a one-row aggregate of
    those counts, attached by broadcast (one row is a proven size bound).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    return (
        counts.join(F.broadcast(total), how="inner")
        .filter(F.col("count") >= F.col("_total") * F.lit(share))
        .select(key, F.col("count").cast("double").alias("count"))
    )


def stratified_sample(
    df: DataFrame, stratum: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """A seeded sample of ``round(fraction * n)`` rows (at least one) from every stratum.

    Each row's rank key is ``xxhash64(seed, key)``, so every row of a stratum is equally likely
    to be chosen, the same seed always gives the same sample and another seed another one.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    cell = F.shiftrightunsigned(h, 48)
    keyed = df.select(stratum, key, h.alias("_h"), cell.alias("_cell"))
    hist = keyed.groupBy(stratum, "_cell").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(stratum).orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(stratum)
    n = F.sum("_c").over(whole)
    target = F.greatest(F.floor(n * F.lit(fraction) + F.lit(0.5)), F.lit(1)).cast("bigint")
    cum = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_target", target)
    # The boundary cell is the first whose running count reaches the target.
    boundary = (
        cum.filter(F.col("_cum") >= F.col("_target"))
        .groupBy(stratum)
        .agg(F.min(F.struct("_cell", "_cum", "_c", "_target")).alias("_b"))
        .select(
            stratum,
            F.col("_b._cell").alias("_bcell"),
            (F.col("_b._target") - (F.col("_b._cum") - F.col("_b._c"))).alias("_need"),
        )
    )
    marked = keyed.join(boundary, stratum)
    below = marked.filter(F.col("_cell") < F.col("_bcell"))
    edge = marked.filter(F.col("_cell") == F.col("_bcell"))
    rank = F.row_number().over(Window.partitionBy(stratum, "_cell").orderBy("_h", key))
    edge_kept = edge.withColumn("_r", rank).filter(F.col("_r") <= F.col("_need"))
    return below.select(key, stratum).unionByName(edge_kept.select(key, stratum))
