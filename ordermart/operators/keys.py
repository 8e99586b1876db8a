"""Dense, repeatable surrogate keys without a global sort.

A global ``row_number()`` moves every row into one partition, and
``monotonically_increasing_id`` is neither dense nor stable across reruns. Instead each row is
hashed into one of ``buckets`` groups by its natural key; rows are numbered inside their bucket
in natural-key order (one shuffle, by bucket), each bucket's count is read off the same
partitions, and each bucket is offset by the running total of the counts of the buckets before
it. The offsets table has at most ``buckets`` rows, which bounds the broadcast.
The same input always gives the same keys, whatever its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def with_dense_key(
    df: DataFrame, natural_key: str, key_name: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Prepend ``key_name`` holding 1..N, one value per row, ordered within hash buckets.

    Rows are ordered by the natural key and then by every other column, so the assignment is
    fixed even if the natural key repeats.
    """
    others = [c for c in df.columns if c != natural_key]
    within = Window.partitionBy("_bucket").orderBy(
        F.col(natural_key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in others]
    )
    numbered = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col(natural_key)), F.lit(buckets))
    ).withColumn("_rn", F.row_number().over(within))
    # The rows are already partitioned by bucket, so counting them needs no further shuffle.
    counts = numbered.groupBy("_bucket").agg(F.max("_rn").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = numbered.join(F.broadcast(offsets), "_bucket").withColumn(
        key_name, (F.col("_offset") + F.col("_rn")).cast("bigint")
    )
    return keyed.select(key_name, *df.columns)
