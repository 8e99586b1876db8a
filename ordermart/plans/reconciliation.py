"""Balance what a refresh published and rejected against the raw rows that it was given."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.warehouse import Warehouse
from ordermart.sources.raw import Raw, distinct_rows, key_column

SIDES = ("raw", "published", "quarantined")


def reconcile(raw: Raw, root: str) -> DataFrame:
    """Count the distinct raw orders and deliveries by month, and the same rows as published or rejected.

    Reads the newest published fact and its quarantine as they stand. One row per table_name and
    month_start of the order (null if unknown): raw_rows, published_rows, quarantined_rows,
    difference_rows (0 after a correct refresh, 1 for a lost order, -1 for one published twice) and
    the sums of subtotal_inr over the same rows, null for deliveries.
    """
    wh = Warehouse(raw.raw_orders.sparkSession, root)
    rows, fact, rejected = distinct_rows(raw), wh.read().fact_order, wh.quarantine()
    months = rows.raw_orders.groupBy("order_id").agg(F.min("order_ts").alias("order_ts"))
    given = {
        "raw_orders": rows.raw_orders.select("order_id", "order_ts", "subtotal_inr"),
        "raw_deliveries": rows.raw_deliveries.select("order_id").join(months, "order_id", "left"),
    }
    published = {"raw_orders": fact, "raw_deliveries": fact.filter("delivery_minutes IS NOT NULL")}
    parts = []
    for table, df in given.items():
        keys = rejected.filter(F.col("table_name") == table).select(F.col("row_key").alias(key_column(table)))
        sides = df, published[table], df.join(keys, key_column(table), "left_semi")
        for side, frame in zip(SIDES, sides):
            money = F.sum("subtotal_inr") if table == "raw_orders" else F.lit(None)
            month = F.trunc("order_ts", "month").alias("month_start")
            sums = frame.groupBy(month).agg(F.count("*").alias("rows"), money.cast("decimal(20,2)").alias("money"))
            parts.append(sums.select(F.lit(table).alias("table_name"), F.lit(side).alias("side"), "month_start", "rows", "money"))
    balance = reduce(DataFrame.union, parts).groupBy("table_name", "month_start").pivot("side", list(SIDES))
    balance = balance.agg(F.sum("rows").alias("rows"), F.sum("money").alias("money"))
    counts = {f"{side}_rows": F.coalesce(f"{side}_rows", F.lit(0)) for side in SIDES}
    left = counts["raw_rows"] - counts["published_rows"] - counts["quarantined_rows"]
    none = F.when(F.col("table_name") == "raw_orders", 0)
    sums = {f"{side}_subtotal_inr": F.coalesce(f"{side}_money", none).cast("decimal(20,2)") for side in SIDES}
    columns = counts | {"difference_rows": left} | sums
    return balance.select("table_name", "month_start", *(value.alias(name) for name, value in columns.items()))
