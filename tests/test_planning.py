"""Merged cities, demand forecasts and shift hours against plain versions and a simple baseline."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ordermart.operators.forecast import city_demand_forecast
from ordermart.operators.segments import segment_summary
from ordermart.plans import capacity, locations, reports, warehouse
from ordermart.plans.star import build
from ordermart.sources.raw import read_raw


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_cities_keep_all_sales(spark, workdir, folder):
    raw = read_raw(spark, data_dir(folder))
    got = {r.city: r for r in locations.conform_locations(raw, f"{workdir}/cities").collect()}
    b = build(raw)
    customers = [r.city for r in b.accepted.raw_customers.select("city").collect()]
    restaurants = [r.city for r in b.accepted.raw_restaurants.select("city").collect()]
    sales = {r.city: r for r in reports.city_sales(b.star).collect()}
    spellings, names = defaultdict(set), defaultdict(Counter)
    for city in customers + restaurants:
        name = unicodedata.normalize("NFC", city.strip(" "))
        spellings[name.lower()].add(city)
        names[name.lower()][name] += 1
    want = {}
    for canonical, own in spellings.items():
        sold = [sales[city] for city in own if city in sales]
        values = [r.net_order_value_inr for r in sold if r.net_order_value_inr is not None]
        name = min(names[canonical], key=lambda n: (-names[canonical][n], n))
        want[name] = (len(own), sum(c in own for c in customers), sum(r.delivered_orders for r in sold), sum(values) if values else None)
    assert {city: tuple(r)[1:] for city, r in got.items()} == want
    published = warehouse.Warehouse(spark, f"{workdir}/cities").read()
    assert published.fact_order.count() == b.star.fact_order.count()
    assert {r.city for r in reports.city_sales(published).collect()} <= set(want)


def test_forecast_is_no_worse_than_the_last_four_weeks(spark):
    start = dt.date(2025, 6, 1)
    orders = reports.facts(build(read_raw(spark, data_dir("sf0.01"))).star, city=True).select("city", "order_ts")
    rows = orders.groupBy("city", F.to_date("order_ts").alias("day")).count().collect()
    actual = {(r.city, r.day): r["count"] for r in rows}
    got = {(r.city, r.order_date): r.predicted_orders for r in city_demand_forecast(orders, start, 30).collect()}
    assert len(got) == 30 * len({city for city, day in actual if day < start}) and min(got.values()) >= 0
    error = base = 0.0
    for (city, day), predicted in got.items():
        weeks = [d for d in (dt.date(2025, 5, 4) + dt.timedelta(days=i) for i in range(28)) if d.weekday() == day.weekday()]
        n = actual.get((city, day), 0)
        error += abs(predicted - n)
        base += abs(sum(actual.get((city, d), 0) for d in weeks) / 4 - n)
    assert error <= base


def test_forecast_follows_the_week_of_a_large_city(spark):
    """Made-up orders: one city orders on Sundays only, a small one has a single order."""
    sundays = [dt.datetime(2025, 3, 2, 12) + dt.timedelta(weeks=i) for i in range(13)]
    rows = [("large", day) for day in sundays for _ in range(2000)] + [("small", dt.datetime(2025, 5, 31, 9)), ("new", dt.datetime(2025, 6, 1))]
    orders = spark.createDataFrame(rows, "city string, order_ts timestamp_ntz")
    got = {(r.city, r.order_date.day): r.predicted_orders for r in city_demand_forecast(orders, dt.date(2025, 6, 1), 7).collect()}
    assert {city for city, _ in got} == {"large", "small"} and len(got) == 14
    assert got["large", 1] == pytest.approx(2000, rel=0.1) and max(got["large", day] for day in range(2, 7)) < 50
    assert city_demand_forecast(orders.limit(0), dt.date(2025, 6, 1), 7).count() == 0


def test_promises_match_a_plain_version(spark):
    b = build(read_raw(spark, data_dir("sf0.001")))
    delivered = b.orders.filter("order_status_key = 1 AND delivered_ts IS NOT NULL").join(b.star.dim_location, "location_key")
    trips = defaultdict(list)
    for r in delivered.collect():
        trips[r.city, r.order_ts.date().replace(day=1)].append(r)
    want = {}
    for (city, month), now in trips.items():
        past = [r for (c, m), rows in trips.items() if c == city and m < month for r in rows]
        if past:
            kept = lambda rows, p: sum(r.delivered_ts <= r.order_ts + dt.timedelta(minutes=p) for r in rows)
            planned = next(p for p in range(1, 10_000) if 10 * kept(past, p) >= 9 * len(past))
            parts = [100 * kept(now, planned), 100 * sum(r.is_on_time for r in now), sum(r.promised_minutes for r in now)]
            want[city, month] = (planned, len(now), *((Decimal(x) / len(now)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in parts))
    got = {(r.city, r.month_start): tuple(r)[2:] for r in capacity.delivery_promise_plan(b).collect()}
    assert want and got == want


def test_segments_are_summed_up_in_their_own_units(spark):
    rfm = spark.createDataFrame([(1, 10, 2, 5.0), (2, 20, 4, 7.0), (3, 1, 1, 1.0)], "customer_id long, recency_days int, frequency long, monetary_inr double")
    segments = spark.createDataFrame([(1, 0), (2, 0), (3, 4)], "customer_id long, segment int")
    assert sorted(map(tuple, segment_summary(rfm, segments).collect())) == [(0, 2, 15.0, 3.0, 6.0), (4, 1, 1.0, 1.0, 1.0)]
