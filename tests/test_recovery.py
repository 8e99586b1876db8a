"""Quarantine repair, reconciliation, courier peaks and the net value bridge against plain versions."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ordermart.plans import capacity, reconciliation, repair, warehouse
from ordermart.plans.star import build
from ordermart.sources.raw import read_raw


@pytest.fixture(scope="module")
def raw(spark):
    """The small exports with a courier whose vehicle is misspelled."""
    given = read_raw(spark, data_dir("sf0.001"))
    busy = given.raw_deliveries.groupBy("partner_id").count().orderBy(F.desc("count"), "partner_id").first().partner_id
    vehicle = F.when(F.col("partner_id") == busy, " bIKE ").otherwise(F.col("vehicle_type"))
    return dataclasses.replace(given, raw_delivery_partners=given.raw_delivery_partners.withColumn("vehicle_type", vehicle))


def _quarantine(raw):
    return {(r.table_name, r.row_key): r.rule for r in build(raw).quarantine.collect()}


def test_repaired_rows_return_with_what_refers_to_them(spark, raw, workdir):
    status = F.initcap(F.trim("order_status"))
    vehicle = F.initcap(F.trim("vehicle_type"))
    right = dataclasses.replace(
        raw,
        raw_orders=raw.raw_orders.withColumns({"order_status": status, "discount_inr": F.coalesce("discount_inr", F.lit(0).cast("decimal(10,2)"))}),
        raw_delivery_partners=raw.raw_delivery_partners.withColumn("vehicle_type", vehicle),
    )
    before, after = _quarantine(raw), _quarantine(right)
    want = {(*key, rule, key[0] != "raw_deliveries") for key, rule in before.items() if key not in after}
    warehouse.raw_quarantine(raw, f"{workdir}/judged")
    for out in ("first", "again"):
        got = repair.repair_quarantine(raw, f"{workdir}/judged", f"{workdir}/{out}").collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {(table, repaired) for table, _, _, repaired in want} == {("raw_delivery_partners", True), ("raw_orders", True), ("raw_deliveries", False)}
    left = spark.read.parquet(f"{workdir}/again/quarantine").collect()
    assert {(r.table_name, r.row_key): r.rule for r in left} == {key: rule for key, rule in before.items() if key in after}
    accepted = warehouse.read_accepted(spark, f"{workdir}/judged")
    columns = ["order_id", "net_order_value_inr", "delivery_minutes"]
    assert sorted(build(accepted).star.fact_order.select(columns).collect()) == sorted(build(right).star.fact_order.select(columns).collect())


def test_reconciliation_finds_lost_and_doubled_orders(spark, raw, workdir):
    warehouse.full_refresh(raw, workdir)
    balance = reconciliation.reconcile(raw, workdir).collect()
    assert {r.difference_rows for r in balance} == {0} and len({r.month_start for r in balance}) > 8
    orders = [r for r in balance if r.table_name == "raw_orders"]
    assert all(r.raw_subtotal_inr == r.published_subtotal_inr + r.quarantined_subtotal_inr for r in orders)
    assert sum(r.raw_rows for r in orders) == raw.raw_orders.distinct().count()
    wh = warehouse.Warehouse(spark, workdir)
    fact = wh.read().fact_order.filter("delivery_minutes IS NOT NULL")
    lost, doubled = (fact.filter(F.month("order_ts") == m).agg(F.min("order_id")).first()[0] for m in (1, 3))
    version = wh.new_version("spoiled")
    for table, df in wh.read().tables().items():
        if table == "fact_order":
            df = df.filter(F.col("order_id") != lost).union(df.filter(F.col("order_id") == doubled))
        wh.write_table(version, table, df)
    wh.write_table(version, "quarantine", wh.quarantine())
    wh.commit(version)
    spoiled = {(r.table_name, r.month_start): r.difference_rows for r in reconciliation.reconcile(raw, workdir).collect() if r.difference_rows}
    want = {dt.date(2025, 1, 1): 1, dt.date(2025, 3, 1): -1}
    assert spoiled == {(table, month): n for table in ("raw_orders", "raw_deliveries") for month, n in want.items()}


def test_peaks_match_brute_force(spark):
    given = read_raw(spark, data_dir("sf0.001"))
    # Made-up times: many trips over midnight, and some that end when others begin.
    begin = F.date_trunc("hour", F.col("assigned_ts")).cast("timestamp_ntz")
    end = begin + F.make_dt_interval(hours=(F.col("order_id") % 30).cast("int"))
    order = F.col("order_id") % 3 == 0
    times = {"assigned_ts": F.when(order, begin).otherwise(F.col("assigned_ts")), "delivered_ts": F.when(order, end).otherwise(F.col("delivered_ts"))}
    given = dataclasses.replace(given, raw_deliveries=given.raw_deliveries.withColumns(times))
    made = build(given)
    cities = {r.customer_id: r.city for r in made.accepted.raw_customers.collect()}
    cities = {r.order_id: cities[r.customer_id] for r in made.accepted.raw_orders.collect()}
    trips = defaultdict(list)
    for r in made.accepted.raw_deliveries.collect():
        day = r.assigned_ts.date()
        while r.assigned_ts < r.delivered_ts and dt.datetime.combine(day, dt.time()) < r.delivered_ts:
            trips[cities[r.order_id], day].append((max(r.assigned_ts, dt.datetime.combine(day, dt.time())), r.delivered_ts))
            day += dt.timedelta(1)
    want = set()
    for (city, day), spans in trips.items():
        busy = [(-sum(a <= at < b for a, b in spans), at) for at, _ in spans]
        want.add((city, day, -min(busy)[0], min(busy)[1]))
    got = list(map(tuple, capacity.peak_deliveries_in_progress(made).collect()))
    assert len(got) == len(want) and set(got) == want and max(row[2] for row in want) > 3


def test_bridge_adds_up_and_matches_a_plain_version(spark):
    star = build(read_raw(spark, data_dir("sf0.001"))).star
    # February is left out, so that a month without orders lies in between.
    star = dataclasses.replace(star, fact_order=star.fact_order.filter("month(order_ts) != 2"))
    ids = {r.customer_key: r.customer_id for r in star.dim_customer.collect()}
    value, months = defaultdict(int), [dt.date(2024 + (i > 1), (i + 10) % 12 + 1, 1) for i in range(8)]
    for r in star.fact_order.filter("order_status_key = 1").collect():
        value[ids[r.customer_key], r.order_ts.date().replace(day=1)] += r.net_order_value_inr
    want = []
    for i, month in enumerate(months):
        row, earlier = [0] * 7, months[:i]
        for customer in set(ids.values()):
            now, last = value.get((customer, month)), value.get((customer, months[i - 1])) if i else None
            known = any((customer, m) in value for m in earlier)
            row[0], row[6] = row[0] + (last or 0), row[6] + (now or 0)
            place = 5 if now is None else 1 if not known else 2 if last is None else 3 if now > last else 4
            row[place] += (now or 0) - (last or 0)
        want.append((month, *row))
    got = list(map(tuple, capacity.net_value_bridge(star).orderBy("month_start").collect()))
    assert got == want and all(sum(row[1:7]) == row[7] for row in got)
    assert got[months.index(dt.date(2025, 2, 1))][7] == 0
