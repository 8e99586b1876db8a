"""Analyses against brute-force versions and stated tolerances."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ordermart.operators.segments import FEATURES, kmeans_segments, standardize
from ordermart.plans import analyses, reports
from ordermart.plans.star import build
from ordermart.sources.raw import read_raw


@pytest.fixture(scope="module")
def b(spark):
    return build(read_raw(spark, data_dir("sf0.01")))


def test_city_rows_sum_to_months(b):
    by_city = analyses.monthly_city_kpis(b.star).groupBy("month_start").agg(
        F.sum("delivered_orders").alias("d"), F.sum("cancelled_orders").alias("c"), F.sum("gmv_inr").alias("g")
    )
    months = reports.monthly_kpis(b.star).select("month_start", "delivered_orders", "cancelled_orders", "gmv_inr")
    assert sorted(by_city.collect()) == sorted(months.collect())
    roll = analyses.kpi_rollup_month_city(b.star)
    total = roll.filter("level = 'total'").first()
    assert total.delivered_orders == months.agg(F.sum("delivered_orders")).first()[0]


def test_approximations_within_tolerance(b):
    exact = {r.city: r.p for r in reports.delivered_facts(b.star, city=True)
             .filter("delivery_minutes IS NOT NULL").groupBy("city")
             .agg(F.percentile(F.col("delivery_minutes").cast("double"), 0.9).alias("p")).collect()}
    for r in analyses.approx_city_delivery_p90(b.star).collect():
        assert abs(r.p90_minutes_approx - exact[r.city]) <= 0.02 * abs(exact[r.city])
    exact_d = {r.m: r.n for r in reports.delivered_facts(b.star).groupBy(F.trunc(F.to_date("order_ts"), "month").alias("m"))
               .agg(F.count_distinct("customer_key").alias("n")).collect()}
    for r in analyses.approx_monthly_distinct_customers(b.star).collect():
        assert abs(r.distinct_customers_approx - exact_d[r.month_start]) <= 0.05 * exact_d[r.month_start]
    counts = {r.restaurant_id: r.n for r in reports.delivered_facts(b.star, restaurant=True)
              .groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.restaurant_id: r.delivered_orders_approx for r in analyses.approx_top_restaurants(b.star).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.005 * total for k, v in got.items())


def test_stratified_sample_bounds_and_seed(b):
    sizes = {r.city: r.n for r in reports.facts(b.star, city=True).groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    s1 = analyses.stratified_order_sample(b.star, seed=1)
    got = {r.city: r.n for r in s1.groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(sizes)
    for city, n in sizes.items():
        assert got[city] >= 1 and abs(got[city] - 0.01 * n) <= 3 * (0.01 * n) ** 0.5 + 1
    assert s1.select("order_id").distinct().count() == s1.count()
    again = analyses.stratified_order_sample(b.star, seed=1)
    other = analyses.stratified_order_sample(b.star, seed=2)
    assert sorted(again.collect()) == sorted(s1.collect()) and sorted(other.collect()) != sorted(s1.collect())


def test_late_arrival_matches_brute_force(spark):
    raw = read_raw(spark, data_dir("sf0.001"))
    pdf = (
        raw.raw_orders.select("order_id", "order_ts").distinct()
        .filter(F.to_date("order_ts").between(dt.date(2024, 11, 1), dt.date(2025, 6, 30)))
        .toPandas().sort_values("order_id")
    )
    prior = pdf["order_ts"].cummax().shift(1)
    late_min = ((prior - pdf["order_ts"]).dt.total_seconds().clip(lower=0).fillna(0)) / 60
    pdf["late"] = late_min > 60
    pdf["lm"] = late_min.apply(int)
    pdf["m"] = pdf["order_ts"].dt.to_period("M").dt.start_time.dt.date
    want = pdf.groupby("m").agg(n=("late", "size"), late=("late", "sum"), mx=("lm", "max"))
    # Sparse ids, some negative, lie in other ranges than dense ones; only their order counts.
    sparse = replace(raw, raw_orders=raw.raw_orders.withColumn("order_id", (F.col("order_id") - 900_000_001_000) * 3_000_000_007))
    for given in (raw, sparse):
        got = {r.month_start: r for r in analyses.late_arrival_profile(given).collect()}
        assert set(got) == set(want.index)
        for m, w in want.iterrows():
            assert (got[m].orders, got[m].late_orders, got[m].max_lateness_minutes) == (w.n, w.late, w.mx)


def test_kmeans_is_a_fixed_point(spark):
    star = build(read_raw(spark, data_dir("sf0.001"))).star
    rfm = analyses.customer_rfm(star)
    seg = kmeans_segments(rfm, k=5)
    z = standardize(rfm).join(seg, "customer_id").toPandas()
    cols = [f"z_{c}" for c in FEATURES]
    centers = z.groupby("segment")[cols].mean()
    assert sorted(centers.index) == [0, 1, 2, 3, 4]
    for _, row in z.iterrows():
        d = ((centers - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d[row.segment] <= d.min() * (1 + 1e-9) + 1e-12
