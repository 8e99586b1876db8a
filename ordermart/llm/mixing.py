"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate, the number of times it should occur in the mix. Among all rates that
give every source its target number of words, entropy balancing takes those closest to the
documents' prior rates. The mix may also be asked to keep the shares that the values of another
column have, such as languages, which overlap with the sources. Sources reach their targets
exactly; shares give way where they pull against the targets.

The closest rates are the priors tilted by one exponential factor for each source and one for each
value of the other column, cut off at the greatest number of copies. The factors solve the convex
dual by Newton steps: Spark sums gradient and curvature over the documents, and its driver
solves for the step from one row for each pair of source and value.

Rates are then rounded into whole copies. The draw of each document is a hash, so reruns agree.
The cut between rounding up and down is chosen for classes of like size, large documents first,
and each class makes up for what the larger ones missed, so that a source comes near its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import saved

WORDS = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-9
MOST_STEPS = 100
_BINS = 1024


def shared_targets(sizes: dict[str | None, int], weights: list[float], total: float, most: float) -> dict[str | None, float]:
    """Share ``total`` words among sources by weight, at most ``most`` times what each has.

    Weights go to the sources in code point order, a null source last, and start over when they
    run out. What a source can't take is shared by the others in the same way.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets, open_, left = {}, set(order), total
    while open_:
        unit = left / sum(weight[source] for source in open_)
        full = {source for source in open_ if unit * weight[source] >= most * sizes[source]}
        targets |= {source: unit * weight[source] for source in open_ - full} if not full else {}
        if not full:
            break
        targets |= {source: float(most * sizes[source]) for source in full}
        open_ -= full
        left = max(0.0, total - sum(targets.values()))
    return targets


def _rate(most: float) -> Column:
    return F.least(F.lit(float(most)), F.col("prior") * F.exp("tilt"))


def _sums(numbers: DataFrame, tilts: np.ndarray, most: float) -> np.ndarray:
    """For each cell at the given tilts: words taken, those of them that a higher tilt would change, and the dual's value."""
    spark = numbers.sparkSession
    known = spark.createDataFrame([(i, float(tilt)) for i, tilt in enumerate(tilts)], "cell int, tilt double")
    rate = _rate(most)
    free = rate < most
    # The value's slope is the rate: it grows like the rate first, and linearly from the cut-off on.
    value = F.when(free, rate).otherwise(most * (1 + F.col("tilt") + F.log(F.col("prior") / most)))
    parts = [F.sum(F.col("size") * part) for part in (rate, F.when(free, rate).otherwise(0.0), value)]
    out = np.zeros((3, len(tilts)))
    for cell, *sums in numbers.where("prior > 0").join(known, "cell").groupBy("cell").agg(*parts).collect():
        out[:, cell] = sums
    return out


def _tilts(numbers: DataFrame, targets: dict[str | None, float], most: float, give: float) -> DataFrame:
    """The tilt of each pair of source and side with which the rates solve the balance: source, side, target, tilt.

    numbers: source, side, prior, size. A tilt is the logarithm of a factor. Of a source that
    can't reach its target, every document gets the greatest rate.
    """
    spark = numbers.sparkSession
    usable = F.when(F.col("prior") > 0, F.col("size")).otherwise(0.0)
    sums = [F.sum("size"), F.sum(usable), F.sum(F.col("size") * F.least(F.lit(float(most)), "prior"))]
    found = numbers.groupBy("source", "side").agg(*sums).collect()
    cells = sorted((row for row in found if row[0] in targets), key=lambda row: [(x is None, x or "") for x in row[:2]])
    sources, sides = (list(dict.fromkeys(row[i] for row in cells)) for i in (0, 1))
    of_source = np.array([sources.index(row[0]) for row in cells], dtype=int)
    of_side = np.array([sides.index(row[1]) for row in cells], dtype=int)
    size, usable, start = np.array([row[2:] for row in cells], dtype=float).reshape(-1, 3).T

    def by_source(x: np.ndarray) -> np.ndarray:
        return np.bincount(of_source, x, len(sources))

    def by_side(x: np.ndarray) -> np.ndarray:
        return np.bincount(of_side, x, len(sides))

    target = np.array([targets[source] for source in sources], dtype=float)
    full, none = target >= most * by_source(usable) * (1 - TOLERANCE), target <= 0
    open_ = ~full & ~none
    fixed = np.where(full[of_source], most * usable, 0.0)
    wanted = by_side(size) / max(size.sum(), 1.0) * (by_source(fixed) + np.where(open_, target, 0.0)).sum()
    slack = give * wanted + TOLERANCE

    if open_.any():
        numbered = [(row[0], row[1], i) for i, row in enumerate(cells) if open_[of_source[i]]]
        known = spark.createDataFrame(numbered, "of string, beside string, cell int")
        same = F.col("source").eqNullSafe(F.col("of")) & F.col("side").eqNullSafe(F.col("beside"))
        numbers = saved(numbers.join(known, same).select("cell", "prior", "size"), "cells")
    x = np.where(open_, np.log(np.where(open_, target, 1.0) / np.where(open_, by_source(start), 1.0)), 0.0)
    y = np.zeros(len(sides))

    def at(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Value of the dual, its gradient by source and by side, and the words that react to the tilts."""
        taken, free, value = _sums(numbers, x[of_source] + y[of_side], most)
        total = value.sum() - x @ np.where(open_, target, 0.0) - y @ (wanted - by_side(fixed)) + slack @ y**2 / 2
        return total, np.where(open_, by_source(taken) - target, 0.0), by_side(taken + fixed) - wanted + slack * y, free

    now = at(x, y) if open_.any() else None
    for _ in range(MOST_STEPS if now else 0):
        value, dx, dy, free = now
        if (abs(dx) <= TOLERANCE * target).all() and (abs(dy) <= TOLERANCE * target.sum()).all():
            break
        # The curvature is diagonal within the sources, which leaves one equation for each side.
        both = np.zeros((len(sources), len(sides)))
        both[of_source, of_side] = free
        own = np.maximum(by_source(free), abs(dx) / 2) + TOLERANCE
        step_y = np.linalg.solve(np.diag(by_side(free) + slack) - both.T @ (both / own[:, None]), dy - both.T @ (dx / own))
        step_x = np.where(open_, (dx - both @ step_y) / own, 0.0)
        part, slope = 1.0, dx @ step_x + dy @ step_y
        now = at(x - step_x, y - step_y)
        while part > 1e-6 and now[0] > value - 1e-4 * part * slope + 1e-12 * abs(value):
            part /= 2
            now = at(x - part * step_x, y - part * step_y)
        x, y = x - part * step_x, y - part * step_y
    # Rounded, so that sums added up in another order lead to the same mix.
    tilt = np.where(open_[of_source], np.round(x[of_source] + y[of_side], 7), np.where(full[of_source], np.inf, -np.inf))
    rows = [(row[0], row[1], float(target[i]), float(t)) for row, i, t in zip(cells, of_source, tilt)]
    return spark.createDataFrame(rows, "source string, side string, target double, tilt double")


def _rated(docs: DataFrame, tilts: DataFrame, most: float) -> DataFrame:
    """Add target and rate; documents without a prior rate stay out."""
    known = tilts.select(F.col("source").alias("of"), F.col("side").alias("beside"), "target", "tilt")
    rated = docs.join(known, docs.source.eqNullSafe(known.of) & docs.side.eqNullSafe(known.beside))
    return rated.withColumn("rate", F.when(F.col("prior") > 0, _rate(most)).otherwise(0.0)).drop("of", "beside", "tilt")


def _cuts(cells: pd.DataFrame) -> pd.DataFrame:
    """For each size class of one source, the bin below which documents get one more copy."""
    rows, missed = [], 0.0
    for group, cell in cells.sort_values(["group", "bin"], ascending=[False, True]).groupby("group", sort=False):
        wanted = cell["expected"].sum() + missed
        reached = [0.0, *cell["size"].cumsum()]
        best = min(range(len(reached)), key=lambda i: abs(reached[i] - wanted))
        missed = wanted - reached[best]
        rows.append((cell["source"].iloc[0], group, int(cell["bin"].iloc[best - 1]) if best else -1))
    return pd.DataFrame(rows, columns=["source", "group", "cut"])


def balanced(
    docs: DataFrame, targets: dict[str | None, float], most: int = 2, steady: str | None = None, give: float = 0.25
) -> tuple[DataFrame, DataFrame]:
    """The rates that entropy balancing finds: for the documents, and for their numbers alone.

    See ``mix`` for the arguments. The first table holds row (all other columns of docs), doc_id, source, side,
    size, prior, target and rate; the second the same without row, for sums that needn't read texts.
    """
    prior = F.coalesce("prior", F.lit(0.0)).cast("double") if "prior" in docs.columns else F.lit(1.0)
    others = [docs[name] for name in docs.columns if name not in ("size", "target", "copies")]
    side = (docs[steady] if steady else F.lit(None)).cast("string").alias("side")
    size = F.coalesce("size", F.lit(0)).alias("size")
    docs = docs.select(F.struct(*others).alias("row"), "doc_id", "source", side, size, prior.alias("prior"))
    numbers = saved(docs.drop("row"), "numbers")
    # Documents alike in all but size are summed up once, for all steps.
    alike = numbers.groupBy("source", "side", "prior").agg(F.sum("size").cast("double").alias("size"))
    tilts = _tilts(saved(alike, "alike"), targets, most, give)
    return _rated(docs, tilts, most), _rated(numbers, tilts, most)


def mix(
    docs: DataFrame, targets: dict[str | None, float], most: int = 2, steady: str | None = None, give: float = 0.25
) -> DataFrame:
    """Choose how often each document occurs in a mix of the given sizes.

    docs: doc_id, source, size (long), and optionally prior (a wanted relative rate, else 1);
    other columns are kept. targets: words wanted from each source; a source without a target is
    left out of the mix. steady: a column whose values (null is one) should keep their shares of all
    words; the more they may give way to the targets and priors, the larger ``give`` is.

    Adds target (double) and copies (0 to ``most``), which replace columns of these names. A null size
    or prior counts as 0. Rows that repeat are drawn alike. Sources are summarised by at most 1024
    numbers for each power of two in size, however many rows they have.
    """
    rated, numbers = balanced(docs, targets, most, steady, give)
    part = F.col("rate") - F.floor("rate")
    draw = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Drawn below its fraction, a document is rounded up; the cut moves that border where needed.
    place = F.floor((draw - part + 1) * (_BINS // 2)).cast("int")
    places = {"part": part, "group": F.length(F.bin("size")), "bin": place}
    uneven = (F.col("part") > 0) & (F.col("size") > 0)
    cells = numbers.withColumns(places).where(uneven).groupBy("source", "group", "bin").agg(
        F.sum("size").cast("double").alias("size"), F.sum(F.col("size") * F.col("part")).alias("expected")
    )
    cuts = cells.groupBy("source").applyInPandas(_cuts, "source string, group int, cut int")
    cuts = saved(cuts, "cuts")  # its size is then known, and the documents needn't be shuffled to meet it
    cuts = cuts.select(F.col("source").alias("of"), F.col("group").alias("sized"), "cut")
    rated = rated.withColumns(places)
    out = rated.join(cuts, rated.source.eqNullSafe(cuts.of) & (rated.group == cuts.sized), "left")
    more = F.when(uneven & (F.col("bin") <= F.col("cut")), 1).otherwise(0)
    return out.select("row.*", "size", "target", (F.floor("rate") + more).cast("int").alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of a table with copies as often as that says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")


def counted(docs: DataFrame) -> DataFrame:
    """Add size, the number of words of the whole text; a null text has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"))


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words of each source, from a table with source and size."""
    return {source: size for source, size in sized.groupBy("source").agg(F.sum("size")).collect()}
