"""Writing jobs: versioned refresh, restart, incremental merge, reports and streaming."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from ordermart.plans import changes, warehouse
from ordermart.plans.star import STAR_TABLES, build
from ordermart.sources.raw import read_raw

MERGE_COLS = [
    "order_id", "order_date_key", "order_ts", "net_order_value_inr", "commission_inr",
    "delivery_minutes", "delivery_variance_minutes", "is_on_time", "customer_rating",
]


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw(spark, data_dir("sf0.001"))


def _rows(df, cols=None):
    return sorted(df.select(*(cols or df.columns)).collect())


def test_refresh_is_repeatable_and_versioned(spark, raw, workdir):
    root = f"{workdir}/wh"
    first = {r.table_name: r.rows for r in warehouse.full_refresh(raw, root).collect()}
    assert first["dim_date"] == 242 and set(first) == set(STAR_TABLES)
    wh = warehouse.Warehouse(spark, root)
    v1 = wh.latest()
    warehouse.full_refresh(raw, root)
    v2 = wh.latest()
    assert v1 != v2
    for t in STAR_TABLES:
        assert _rows(getattr(wh.read(v1), t)) == _rows(getattr(wh.read(v2), t))
    expected = build(raw).star
    assert _rows(wh.read().fact_order) == _rows(expected.fact_order)


class Stopped(Exception):
    """Raised after a write to stop a job there."""


def _stopped_after(writes: int, monkeypatch, job, *args) -> None:
    """Run a job that stops right after so many rows were logged."""
    append, done = warehouse.Warehouse._append, []

    def stop(self, *row):
        append(self, *row)
        done.append(row)
        if len(done) == writes:
            raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(warehouse.Warehouse, "_append", stop)
        with pytest.raises(Stopped):
            job(*args)


def test_refresh_and_merge_can_stop_after_any_write(spark, raw, workdir, monkeypatch):
    want = {t: _rows(df) for t, df in build(raw).star.tables().items()}
    # A refresh logs the quarantine, seven tables and the commit.
    for writes in (1, 8, 9):
        root = f"{workdir}/wh{writes}"
        _stopped_after(writes, monkeypatch, warehouse.full_refresh, raw, root)
        warehouse.resume_refresh(raw, root)
        assert {t: _rows(df) for t, df in warehouse.Warehouse(spark, root).read().tables().items()} == want
    _stopped_after(7, monkeypatch, changes.apply_changes, raw, raw, root)
    counts = {r.table_name: r.rows for r in warehouse.resume_refresh(raw, root).collect()}
    assert counts == {t: len(rows) for t, rows in want.items()}


def test_refresh_without_an_accepted_order(spark, raw, workdir):
    none = dataclasses.replace(raw, raw_orders=raw.raw_orders.withColumn("order_status", F.lit("Pending")))
    counts = {r.table_name: r.rows for r in warehouse.full_refresh(none, f"{workdir}/wh").collect()}
    assert counts["fact_order"] == counts["dim_order_status"] == 0 < counts["dim_customer"]


def test_stopped_refresh_stays_invisible_then_resumes(spark, raw, workdir):
    root = f"{workdir}/wh"
    warehouse.full_refresh(raw, root)
    wh = warehouse.Warehouse(spark, root)
    published = wh.latest()
    stopped = wh.new_version(warehouse.input_mark(raw))
    star = build(raw).star.tables()
    for t in ["dim_date", "dim_customer"]:
        wh.write_table(stopped, t, star[t])
    assert wh.latest() == published and wh.incomplete(warehouse.input_mark(raw)) == stopped
    counts = {r.table_name: r.rows for r in warehouse.resume_refresh(raw, root).collect()}
    assert wh.latest() == stopped
    assert counts["fact_order"] == build(raw).star.fact_order.count()
    for t in STAR_TABLES:
        assert _rows(getattr(wh.read(stopped), t)) == _rows(getattr(wh.read(published), t))


def _differences(old, new):
    """Changed orders by comparing two whole facts with entities instead of keys."""
    rows = []
    for star in (old, new):
        named = star.fact_order.join(star.dim_customer.select("customer_key", "customer_id", "city"), "customer_key")
        named = named.join(star.dim_restaurant.select("restaurant_key", "restaurant_id"), "restaurant_key")
        named = named.join(star.dim_delivery_partner.select("delivery_partner_key", "partner_id"), "delivery_partner_key", "left")
        named = named.join(star.dim_order_status, "order_status_key")
        named = named.drop("customer_key", "restaurant_key", "delivery_partner_key", "order_status_key", "location_key")
        rows.append({r.order_id: r for r in named.collect()})
    old, new = rows
    feed = [(i, "insert" if i not in old else "update", new[i]) for i in new if old.get(i) != new[i]]
    feed += [(i, "delete", old[i]) for i in old if i not in new]
    return sorted((i, kind, r.city, r.net_order_value_inr, r.delivery_minutes) for i, kind, r in feed)


def test_changes_give_the_fact_of_a_rebuild(spark, raw, workdir):
    root = f"{workdir}/wh"
    later = F.col("order_ts") >= F.lit(dt.datetime(2025, 6, 1))
    older = dataclasses.replace(
        raw,
        raw_orders=raw.raw_orders.filter(~later | (F.col("order_id") % 7 == 0)),
        raw_deliveries=raw.raw_deliveries.filter("order_id % 50 != 0"),
        raw_customers=raw.raw_customers.withColumn("city", F.expr("if(customer_id % 40 = 0, 'Elsewhere', city)")),
    )
    # Some orders of January are gone in the newer snapshot, and one courier was renamed.
    newer = dataclasses.replace(
        raw,
        raw_orders=raw.raw_orders.filter("order_id % 90 != 1 OR month(order_ts) != 1"),
        raw_delivery_partners=raw.raw_delivery_partners.withColumn("partner_name", F.expr("if(partner_id = 1, 'New', partner_name)")),
    )
    warehouse.full_refresh(older, root)
    feed = changes.apply_changes(older, newer, root)
    rebuilt = build(newer).star
    merged = warehouse.Warehouse(spark, root).read()
    assert _rows(merged.fact_order, MERGE_COLS) == _rows(rebuilt.fact_order, MERGE_COLS)
    assert _differences(merged, rebuilt) == []
    want = _differences(build(older).star, rebuilt)
    assert _rows(feed, changes.FEED_COLUMNS) == want
    assert {kind for _, kind, *_ in want} == {"insert", "update", "delete"}


def test_changes_leave_other_months_alone(spark, raw, workdir):
    root = f"{workdir}/wh"
    older = dataclasses.replace(raw, raw_orders=raw.raw_orders.filter(F.col("order_ts") < F.lit(dt.datetime(2025, 6, 1))))
    warehouse.full_refresh(older, root)
    assert changes.apply_changes(older, raw, root).filter("change != 'insert'").count() == 0
    assert warehouse.months_rewritten(spark, root) == ["2025-06"]
    changes.apply_changes(raw, raw, root)
    assert warehouse.months_rewritten(spark, root) == []
    assert _rows(warehouse.Warehouse(spark, root).read().fact_order, MERGE_COLS) == _rows(build(raw).star.fact_order, MERGE_COLS)


def test_reports_refresh_writes_every_report(spark, raw, workdir):
    root = f"{workdir}/wh"
    warehouse.full_refresh(raw, root)
    counts = {r.report_name: r.rows for r in warehouse.reports_refresh(spark, root, f"{workdir}/rep").collect()}
    assert len(counts) == 10 and counts["entity_counts"] == 4


def _split(df, folder, parts):
    pos = F.percent_rank().over(Window.orderBy(F.monotonically_increasing_id()))
    chunked = df.withColumn("_c", F.least(F.floor(pos * parts), F.lit(parts - 1))).cache()
    for i in range(parts):
        chunked.filter(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)
