"""The raw ingest job: conforming reads, the discount default, repeats, failing before writing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ordermart.plans.warehouse import raw_ingest
from ordermart.sources.raw import RAW_TABLES, ddl


def _write_exports(spark, folder, orders_ddl, orders):
    t = dt.datetime(2025, 1, 5, 12)
    rows = {
        "raw_customers": [(1, "A", dt.date(2024, 12, 1), "Pune")] * 2,
        "raw_restaurants": [(10, "R", "Cafe", "Pune", Decimal("0.1000"))],
        "raw_delivery_partners": [(100, "K", "Bike", "Pune")],
        "raw_deliveries": [(1000, 100, t, t, t, 30, None)],
    }
    for table in RAW_TABLES:
        if table == "raw_orders":
            spark.createDataFrame(orders, orders_ddl).write.parquet(f"{folder}/{table}.parquet")
        else:
            spark.createDataFrame(rows[table], ddl(table)).write.parquet(f"{folder}/{table}.parquet")


def test_missing_discount_reads_as_zero_and_repeats_collapse(spark, workdir):
    t = dt.datetime(2025, 1, 5, 12)
    no_discount = (
        "order_id bigint, customer_id bigint, restaurant_id bigint, order_ts timestamp_ntz, "
        "order_status string, subtotal_inr decimal(10,2), delivery_fee_inr decimal(10,2)"
    )
    orders = [(1000, 1, 10, t, "Delivered", Decimal("100.00"), Decimal("20.00"))] * 3
    _write_exports(spark, f"{workdir}/in", no_discount, orders)
    stats = {r.table_name: r for r in raw_ingest(spark, f"{workdir}/in", f"{workdir}/raw").collect()}
    assert (stats["raw_orders"].rows_read, stats["raw_orders"].repeats_dropped, stats["raw_orders"].rows_written) == (3, 2, 1)
    assert stats["raw_customers"].repeats_dropped == 1
    written = spark.read.parquet(f"{workdir}/raw/raw_orders").first()
    assert written.discount_inr == Decimal("0.00")


def test_unfit_value_fails_before_anything_is_written(spark, workdir):
    t = dt.datetime(2025, 1, 5, 12)
    text_ids = (
        "order_id string, customer_id bigint, restaurant_id bigint, order_ts timestamp_ntz, order_status string, "
        "subtotal_inr decimal(10,2), delivery_fee_inr decimal(10,2), discount_inr decimal(10,2)"
    )
    orders = [("not-a-number", 1, 10, t, "Delivered", Decimal("1.00"), Decimal("1.00"), Decimal("0.00"))]
    _write_exports(spark, f"{workdir}/in", text_ids, orders)
    with pytest.raises(Exception):
        raw_ingest(spark, f"{workdir}/in", f"{workdir}/raw")
    assert not os.path.exists(f"{workdir}/raw")
