"""Quarantine rules and whole-table checks, on rows built here and on the odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir
from oracle import duck
from ordermart.operators import quality
from ordermart.plans.star import build
from ordermart.sources.raw import ddl, raw_from_frames, read_raw

T = dt.datetime(2025, 1, 10, 12, 0)


def _raw(spark, customers, restaurants, partners, orders, deliveries):
    frames = {
        "raw_customers": spark.createDataFrame(customers, ddl("raw_customers")),
        "raw_restaurants": spark.createDataFrame(restaurants, ddl("raw_restaurants")),
        "raw_delivery_partners": spark.createDataFrame(partners, ddl("raw_delivery_partners")),
        "raw_orders": spark.createDataFrame(orders, ddl("raw_orders")),
        "raw_deliveries": spark.createDataFrame(deliveries, ddl("raw_deliveries")),
    }
    return raw_from_frames(frames)


@pytest.fixture(scope="module")
def small(spark):
    d = Decimal
    customers = [
        (1, "Asha", dt.date(2024, 12, 1), "Pune"),
        (1, "Asha", dt.date(2024, 12, 1), "Pune"),  # exact repeat
        (2, None, dt.date(2024, 12, 1), "Pune"),  # not_null
        (3, "Ravi", dt.date(2024, 12, 1), " Pune"),
    ]
    restaurants = [
        (10, "Dosa Hut", "South Indian", "Pune", d("0.2000")),
        (11, "Bad Rate", "Cafe", "Pune", d("1.5000")),  # domain
    ]
    partners = [(100, "Kiran", "Bike", "Pune"), (101, "Mohan", "bike", "Pune")]  # second: domain
    orders = [
        (1000, 1, 10, T, "Delivered", d("100.10"), d("20.00"), d("0.00")),
        (1000, 1, 10, T, "Delivered", d("100.10"), d("20.00"), d("0.00")),  # exact repeat
        (1001, 2, 10, T, "Delivered", d("100.00"), d("20.00"), d("0.00")),  # rejected customer
        (1002, 1, 11, T, "Delivered", d("100.00"), d("20.00"), d("0.00")),  # rejected restaurant
        (1003, 1, 10, dt.datetime(1970, 1, 1), "Delivered", d("1.00"), d("1.00"), d("0.00")),  # calendar
        (1004, 1, 10, T, "Pending", d("1.00"), d("1.00"), d("0.00")),  # domain
        (1005, 1, 10, T, "Delivered", d("1.00"), d("1.00"), None),  # not_null
        (1006, 3, 10, T, "Cancelled", d("10.00"), d("0.00"), d("40.00")),  # negative net, allowed
        (1007, 99, 10, T, "Delivered", d("1.00"), d("1.00"), d("0.00")),  # unknown customer
    ]
    later = T + dt.timedelta(minutes=30)
    deliveries = [
        (1000, 100, T, T, later, 40, d("5.0")),
        (1006, 100, T, T, later, 40, None),  # cancelled order with a delivery
        (1001, 100, T, T, later, 40, None),  # order rejected: reference
        (1007, 101, T, T, later, 40, None),  # order and partner rejected: reference
        (1004, 100, T, T, later, 0, None),  # domain before reference
        (1005, 100, T, T, later, 40, d("5.0")),
        (1005, 100, T, T, later, 41, d("5.0")),  # two distinct rows: duplicate_key
    ]
    return _raw(spark, customers, restaurants, partners, orders, deliveries)


def test_quarantine_first_rule(small):
    got = {(r.table_name, r.row_key): r.rule for r in build(small).quarantine.collect()}
    assert got == {
        ("raw_customers", 2): "not_null",
        ("raw_restaurants", 11): "domain",
        ("raw_delivery_partners", 101): "domain",
        ("raw_orders", 1001): "reference",
        ("raw_orders", 1002): "reference",
        ("raw_orders", 1003): "calendar",
        ("raw_orders", 1004): "domain",
        ("raw_orders", 1005): "not_null",
        ("raw_orders", 1007): "reference",
        ("raw_deliveries", 1001): "reference",
        ("raw_deliveries", 1007): "reference",
        ("raw_deliveries", 1004): "domain",
        ("raw_deliveries", 1005): "reference",
    }


def test_duplicate_key_when_order_is_accepted(spark):
    d = Decimal
    raw = _raw(
        spark,
        [(1, "A", dt.date(2024, 12, 1), "Pune")],
        [(10, "R", "C", "Pune", d("0.1000"))],
        [(100, "K", "Bike", "Pune")],
        [(1000, 1, 10, T, "Delivered", d("1.00"), d("1.00"), d("0.00"))],
        [(1000, 100, T, T, T, 40, None), (1000, 100, T, T, T, 41, None)],
    )
    b = build(raw)
    assert [(r.table_name, r.row_key, r.rule) for r in b.quarantine.collect()] == [
        ("raw_deliveries", 1000, "duplicate_key")
    ]
    fact = b.star.fact_order.collect()
    assert len(fact) == 1 and fact[0].delivery_minutes is None


def test_fact_of_small(small):
    star = build(small).star
    rows = {r.order_id: r for r in star.fact_order.collect()}
    assert sorted(rows) == [1000, 1006]
    assert rows[1000].commission_inr == Decimal("20.02")
    assert rows[1000].delivery_minutes == Decimal("30.00") and rows[1000].is_on_time is True
    assert rows[1006].net_order_value_inr == Decimal("-30.00")
    assert rows[1006].delivery_minutes == Decimal("30.00")  # a cancelled order keeps its delivery
    cities = sorted(r.city for r in star.dim_location.collect())
    assert cities == [" Pune", "Pune"]
    keys = sorted(r.customer_key for r in star.dim_customer.collect())
    assert keys == [1, 2]


def test_keys_repeat_across_partitionings(spark):
    raw = read_raw(spark, data_dir("sf0.001"))
    a = build(raw).star.dim_customer
    shuffled = raw.map(lambda _n, df: df.repartition(7))
    b = build(shuffled).star.dim_customer
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    assert sorted(r.customer_key for r in a.collect()) == list(range(1, n + 1))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_checks_match_brute_force(spark, sf):
    path = data_dir(sf)
    raw = read_raw(spark, path)
    con = duck(path)
    nulls = {(r.table_name, r.column_name): r.nulls for r in quality.check_not_null(raw).collect()}
    assert len(nulls) == 27
    assert nulls[("raw_orders", "order_ts")] == con.execute(
        "SELECT count(*) FROM raw_orders WHERE order_ts IS NULL"
    ).fetchone()[0]
    report = {(r.table_name, r.rule): r.violations for r in quality.integrity_report(raw).collect()}
    assert len(report) == 45
    assert report[("raw_orders", "unique:order_id")] == con.execute(
        "SELECT count(*) FROM (SELECT order_id FROM raw_orders GROUP BY 1 HAVING count(*) > 1)"
    ).fetchone()[0]
    assert report[("raw_deliveries", "reference:order_id")] == con.execute(
        "SELECT count(*) FROM raw_deliveries WHERE order_id IS NOT NULL "
        "AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)"
    ).fetchone()[0]
    assert report[("raw_orders", "calendar:order_ts")] == con.execute(
        "SELECT count(*) FROM raw_orders WHERE CAST(order_ts AS DATE) NOT BETWEEN "
        "DATE '2024-11-01' AND DATE '2025-06-30'"
    ).fetchone()[0]
    dom = quality.check_domain(raw)
    rates = dom.filter("column_name = 'commission_rate'").collect()
    for r in rates:
        assert "." in r.bad_value and len(r.bad_value.split(".")[1]) == 4
    unique = quality.check_unique(raw).filter("table_name = 'raw_orders'").count()
    assert unique == report[("raw_orders", "unique:order_id")]
    refs = quality.check_references(raw).filter("table_name = 'raw_orders'").count()
    assert refs == con.execute(
        "SELECT (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id FROM raw_orders "
        "WHERE customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))) + "
        "(SELECT count(*) FROM (SELECT DISTINCT order_id, restaurant_id FROM raw_orders "
        "WHERE restaurant_id NOT IN (SELECT restaurant_id FROM raw_restaurants)))"
    ).fetchone()[0]
