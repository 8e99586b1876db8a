"""Exact arithmetic edge cases on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.functions.exact import mean2, mean_minutes2, pct2, pctl2
from ordermart.operators.fact import commission, delivery_measures


def test_mean_rounds_once(spark):
    rows = [(Decimal("0.01"),)] * 10_000 + [(Decimal("0.00"),)] * 10_001 + [(None,)]
    df = spark.createDataFrame(rows, "x decimal(10,2)")
    assert df.agg(mean2("x").alias("m")).first().m == Decimal("0.00")


def test_rate_is_decimal_not_double(spark):
    df = spark.createDataFrame([(True,)] * 23 + [(False,)] * 137, "ok boolean")
    r = df.agg(pct2(F.count_if("ok"), F.count(F.lit(1))).alias("r")).first().r
    assert r == Decimal("14.38")


def test_rate_of_nothing_is_null(spark):
    df = spark.createDataFrame([(1,)], "x int").filter("x > 5")
    assert df.agg(pct2(F.count_if(F.lit(True)), F.count(F.lit(1))).alias("r")).first().r is None


def test_percentile_interpolates_and_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("10.04"),), (Decimal("10.09"),)], "x decimal(10,2)")
    assert df.agg(pctl2("x", 0.9).alias("p")).first().p == Decimal("10.09")
    half = spark.createDataFrame([(Decimal("10.04"),), (Decimal("10.05"),)], "x decimal(10,2)")
    assert half.agg(pctl2("x", 0.5).alias("p")).first().p == Decimal("10.05")


def test_commission_rounds_per_order(spark):
    df = spark.createDataFrame([(Decimal("100.10"), Decimal("0.2500"))] * 2, "s decimal(10,2), r decimal(5,4)")
    got = df.select(commission(F.col("s"), F.col("r")).alias("c"))
    assert [r.c for r in got.collect()] == [Decimal("25.03")] * 2
    assert got.agg(F.sum("c")).first()[0] == Decimal("50.06")


def _measures(spark, order_ts, delivered_ts, promise):
    df = spark.createDataFrame([(order_ts, delivered_ts, promise)], "o timestamp_ntz, d timestamp_ntz, p int")
    m = delivery_measures(F.col("o"), F.col("d"), F.col("p"))
    return df.select(*[v.alias(k) for k, v in m.items()]).first()


def test_delivery_minutes_and_on_time(spark):
    t0 = dt.datetime(2025, 3, 1, 12, 0, 0)
    r = _measures(spark, t0, t0 + dt.timedelta(seconds=1800.3), 40)
    assert (r.delivery_minutes, r.delivery_variance_minutes, r.is_on_time) == (
        Decimal("30.01"), Decimal("-10.00"), True
    )
    on_deadline = _measures(spark, t0, t0 + dt.timedelta(minutes=40), 40)
    assert on_deadline.is_on_time is True and on_deadline.delivery_variance_minutes == Decimal("0.00")
    just_late = _measures(spark, t0, t0 + dt.timedelta(minutes=40, seconds=0.2), 40)
    assert just_late.is_on_time is False and just_late.delivery_variance_minutes == Decimal("0.00")
    negative = _measures(spark, t0, t0 - dt.timedelta(seconds=90), 30)
    assert negative.delivery_minutes == Decimal("-1.50")


def test_mean_minutes_is_exact(spark):
    us = [30_000_000, 30_000_001]  # 0.5 and 0.50000001666 minutes: mean rounds to 0.50
    df = spark.createDataFrame([(u,) for u in us] + [(None,)], "u bigint")
    assert df.agg(mean_minutes2(F.col("u")).alias("m")).first().m == Decimal("0.50")
    half = spark.createDataFrame([(300_000,), (300_000,)], "u bigint")  # 0.005 minutes each
    assert half.agg(mean_minutes2(F.col("u")).alias("m")).first().m == Decimal("0.01")


def test_aggregates_match_decimal_brute_force(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(20250601)
    rows, groups = [], {}
    for g in range(300):
        n = rng.choice([1, 2, 3, 7, 10, 41])
        vals = [Decimal(rng.randint(-5000, 500000)) / 100 for _ in range(n)]
        flags = [rng.random() < 0.37 for _ in range(n)]
        groups[g] = (vals, flags)
        rows += [(g, v, f) for v, f in zip(vals, flags)]
    df = spark.createDataFrame(rows, "g int, x decimal(10,2), ok boolean")
    got = {
        r.g: r
        for r in df.groupBy("g").agg(
            mean2("x").alias("m"),
            pct2(F.count_if("ok"), F.count(F.lit(1))).alias("r"),
            pctl2("x", 0.9).alias("p90"),
            pctl2("x", 0.5).alias("p50"),
            pctl2("x", 0.99).alias("p99"),
        ).collect()
    }

    def q2(d):
        return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    def pctl(vals, p):
        v = sorted(vals)
        h = Decimal(str(p)) * (len(v) - 1)
        lo = int(h)
        hi = min(lo + 1, len(v) - 1)
        return q2(v[lo] + (h - lo) * (v[hi] - v[lo]))

    for g, (vals, flags) in groups.items():
        r = got[g]
        assert r.m == q2(sum(vals) / len(vals))
        assert r.r == q2(Decimal(100 * sum(flags)) / len(flags))
        assert (r.p50, r.p90, r.p99) == (pctl(vals, 0.5), pctl(vals, 0.9), pctl(vals, 0.99))
