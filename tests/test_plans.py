"""Physical plan checks: the hot path stays in the JVM and filters reach the Parquet scan."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import data_dir
from ordermart.operators import quality
from ordermart.plans import changes, reports, warehouse
from ordermart.plans.star import build
from ordermart.session import written
from ordermart.sources.raw import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh"))
    warehouse.full_refresh(read_raw(spark, data_dir("sf0.001")), root)
    return warehouse.Warehouse(spark, root).read()


def test_build_and_reports_run_without_python(spark):
    star = build(read_raw(spark, data_dir("sf0.001"))).star
    for name, fn in reports.STANDARD_REPORTS.items():
        plan = _plan(fn(star))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_fact_reads_orders_and_deliveries_once(spark):
    plan = _plan(build(read_raw(spark, data_dir("sf0.001"))).star.fact_order)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert sum("subtotal_inr" in line for line in scans) == 1
    assert sum("promised_minutes" in line for line in scans) == 1


def test_quarantine_reads_deliveries_once(spark):
    plan = _plan(build(read_raw(spark, data_dir("sf0.001"))).quarantine)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert sum("promised_minutes" in line for line in scans) == 1


def test_delivered_filter_reaches_the_fact_scan(stored):
    plan = _plan(reports.city_delivery_performance(stored))
    fact_scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "delivery_minutes" in line]
    assert fact_scans and all("EqualTo(order_status_key,1)" in line for line in fact_scans)
    assert all("subtotal_inr" not in line for line in fact_scans)


def test_saved_orders_give_the_same_rows_and_are_shuffled_no_more(spark):
    raw = read_raw(spark, data_dir("odd"))
    plain, saved = build(raw), build(raw, save=lambda rows: written(rows, "judged"))
    tables = [(b.identified, b.quarantine, *b.accepted.tables().values()) for b in (plain, saved)]
    for a, b in zip(*tables):
        assert a.count() == b.count() > 0 and a.exceptAll(b.select(a.columns)).count() == 0
    fact = _plan(build(raw, warehouse_dimensions(saved), save=lambda rows: written(rows, "judged")).star.fact_order)
    assert "Exchange hashpartitioning" not in fact


def warehouse_dimensions(made):
    return {name: written(df, name) for name, df in made.star.tables().items() if name.startswith("dim_")}


def test_reference_checks_hold_no_distinct_parents(spark):
    plan = _plan(quality._orphans(read_raw(spark, data_dir("sf0.001")), "raw_deliveries", "order_id", "raw_orders", "order_id"))
    assert "LeftAnti" in plan and "Aggregate" not in plan


def test_judged_orders_are_not_aggregated_whole(spark):
    """Made-up orders: one repeated exactly, one repeated with a null, one in two versions."""
    rows = [(1, 10, None), (1, 10, None), (2, None, None), (2, None, None), (3, 5, None), (3, 6, None), (4, 7, "domain")]
    orders = spark.createDataFrame(rows, "order_id long, subtotal_inr int, _rule string")
    deliveries = spark.createDataFrame([(1, 100), (3, 300), (4, 400), (9, 900)], "order_id long, partner_id long")
    joined = quality.orders_with_deliveries(orders, deliveries)
    assert "HashAggregate" not in _plan(joined)
    got = Counter((r.order_id, r.subtotal_inr, r.partner_id) for r in joined.collect())
    assert got == Counter([(1, 10, 100), (2, None, None), (3, 5, 300), (3, 6, 300), (4, 7, None), (None, None, 400), (None, None, 900)])


def test_snapshots_are_compared_without_moving_whole_rows(spark):
    """Made-up orders: 1 swaps a value with a null, 2 and 3 stay the same, 4 is gone and 5 is new."""
    columns = "order_id long, subtotal_inr int, discount_inr int"
    old = spark.createDataFrame([(1, 5, None), (2, 1, 1), (3, None, 2), (3, None, 2), (4, 1, 1)], columns)
    new = spark.createDataFrame([(1, None, 5), (2, 1, 1), (2, 1, 1), (3, None, 2), (5, 1, 1)], columns)
    changed = changes.changed_keys("raw_orders", old, new)
    assert not [line for line in _plan(changed).split("\n") if "HashAggregate" in line and "subtotal_inr" in line]
    assert sorted(r.order_id for r in changed.collect()) == [1, 4, 5]


def test_published_and_intermediate_tables_are_stored_compactly(spark, stored):
    files = stored.fact_order.inputFiles() + written(spark.range(10), "numbers").inputFiles()
    assert files and all(".zstd." in name for name in files)
