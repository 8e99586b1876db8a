"""k-means customer segments on standardized recency, frequency and monetary value.

Spark ML's ``KMeans`` (k-means|| seeding, Lloyd iterations) does the heavy lifting on the
executors. Its result is then polished with plain Lloyd steps until it is a true fixed point:
every center is the mean of its members and every member is nearest to its own center. Each
step is one pass over the features plus an aggregate of k rows; the k centers (k x 3 numbers)
travel to the driver and back as literals, which bounds what passes through it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint_root

FEATURES = ("recency_days", "frequency", "monetary_inr")


def standardize(rfm: DataFrame) -> DataFrame:
    """(x - mean) / population standard deviation for each feature, as doubles."""
    stats = rfm.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in FEATURES],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in FEATURES],
    ).first()
    cols = []
    for c in FEATURES:
        sd = stats[f"s_{c}"] or 0.0
        centered = F.col(c).cast("double") - F.lit(stats[f"m_{c}"] or 0.0)
        cols.append((centered / F.lit(sd) if sd > 0 else centered * F.lit(0.0)).alias(f"z_{c}"))
    return rfm.select("customer_id", *cols)


def _dist2(center: list[float]) -> Column:
    return sum((F.col(f"z_{c}") - F.lit(v)) ** 2 for c, v in zip(FEATURES, center))


def _assign(df: DataFrame, centers: list[list[float]]) -> DataFrame:
    dists = F.array(*[F.struct(_dist2(c).alias("d"), F.lit(i).alias("k")) for i, c in enumerate(centers)])
    return df.withColumn("segment", F.array_min(dists)["k"].cast("int"))


def _means(assigned: DataFrame, k: int, old: list[list[float]]) -> list[list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(f"z_{c}").alias(c) for c in FEATURES]).collect()
    new = [list(c) for c in old]
    for r in rows:
        new[r.segment] = [r[c] for c in FEATURES]
    return new


def kmeans_segments(rfm: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Assign every customer of ``rfm`` to one of ``k`` segments at a k-means fixed point.

    Steps go on until the centers stay where they are. Raises RuntimeError if rounding makes them
    come back to earlier ones instead.
    """
    checkpoint_root(rfm.sparkSession)
    z = standardize(rfm.checkpoint()).checkpoint()
    distinct_points = z.select(*[f"z_{c}" for c in FEATURES]).distinct().limit(k).count()
    k_eff = min(k, distinct_points)
    if k_eff == 0:
        return z.select("customer_id", F.lit(0).alias("segment"))
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="features").transform(z)
    model = KMeans(k=k_eff, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    seen: set[tuple] = set()
    while True:
        state = tuple(map(tuple, centers))
        if state in seen:
            raise RuntimeError("the segments have no fixed point from these centers")
        seen.add(state)
        assigned = _assign(z, centers).checkpoint()
        used = {r.segment for r in assigned.select("segment").distinct().collect()}
        if len(used) < k_eff:
            # Re-seed an empty segment at the point farthest from its own center.
            far = (
                assigned.withColumn("_d", F.array_min(F.array(*[_dist2(c) for c in centers])))
                .agg(F.max_by(F.struct(*[f"z_{c}" for c in FEATURES]), "_d").alias("p"))
                .first()["p"]
            )
            empty = min(set(range(k_eff)) - used)
            centers[empty] = [far[f"z_{c}"] for c in FEATURES]
            continue
        new = _means(assigned, k_eff, centers)
        if all(abs(a - b) <= 1e-12 * max(1.0, abs(a)) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1)):
            return assigned.select("customer_id", "segment")
        centers = new


def segment_summary(rfm: DataFrame, segments: DataFrame) -> DataFrame:
    """Size and mean features of each segment that has customers, in the features' own units."""
    means = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in FEATURES]
    return rfm.join(segments, "customer_id").groupBy("segment").agg(F.count("*").alias("customers"), *means)
