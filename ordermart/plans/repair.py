"""Repair quarantined rows whose only fault is a spelling or a missing discount."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.quality import (
    ORDER_STATUSES,
    RULE_COL,
    VEHICLE_TYPES,
    judge_deliveries,
    judge_master,
    judge_orders,
)
from ordermart.session import written
from ordermart.sources.raw import RAW_DEFAULTS, RAW_SCHEMAS, Raw, key_column

RECOVERED = "table_name string, row_key bigint, rule string, repaired boolean"


def _spelled(column: str, allowed: tuple[str, ...]) -> Column:
    """The allowed value that a string equals but for case and surrounding spaces, else the string."""
    plain = F.lower(F.trim(column))
    return reduce(lambda other, value: F.when(plain == value.lower(), value).otherwise(other), allowed, F.col(column))


def repaired_values(table: str) -> dict[str, Column]:
    """Columns of a raw table that can be repaired, with their repaired values."""
    discount = F.coalesce("discount_inr", F.lit(RAW_DEFAULTS["raw_orders", "discount_inr"]).cast("decimal(10,2)"))
    return {
        "raw_delivery_partners": {"vehicle_type": _spelled("vehicle_type", VEHICLE_TYPES)},
        "raw_orders": {"order_status": _spelled("order_status", ORDER_STATUSES), "discount_inr": discount},
    }.get(table, {})


def repair_quarantine(raw: Raw, judged: str, out: str) -> DataFrame:
    """Bring rejected rows back that a repair makes acceptable.

    judged: the folder written by ``warehouse.raw_quarantine`` over the same raw rows. Statuses and
    vehicles are respelled and missing discounts become 0.00. Only quarantined rows are judged again:
    couriers and orders with a repaired value, then deliveries that lacked their order or courier.
    Recovered rows are added to the accepted tables of ``judged``; what is still rejected is written
    to ``out/quarantine`` and what came back to ``out/recovered``. Returns the latter: table_name,
    row_key, the rule that the row had broken, and repaired (false if only a row that it refers to
    was repaired). A run that was stopped can be started again.
    """
    spark = raw.raw_orders.sparkSession
    quarantine = spark.read.parquet(f"{judged}/quarantine")

    def accepted(table: str) -> DataFrame:
        return spark.read.parquet(f"{judged}/accepted/{table}")

    def rejected(table: str) -> DataFrame:
        """Distinct rejected rows with the rule that they broke."""
        key = key_column(table)
        rules = quarantine.filter(F.col("table_name") == table).select(F.col("row_key").alias(key), F.col("rule").alias("_broke"))
        return raw.tables()[table].join(rules, key).distinct()

    def recover(table: str, rows: DataFrame) -> DataFrame:
        """Add the rows that are now right to the accepted table, unless an earlier run did."""
        columns = [c for c, _ in RAW_SCHEMAS[table]]
        right = written(rows.filter(F.col(RULE_COL).isNull()).select(*columns, "_broke"), "recovered")
        there = accepted(table).join(right.select(key_column(table)), key_column(table), "left_semi")
        right.select(*columns).distinct().exceptAll(written(there, "accepted").distinct()).write.mode("append").parquet(f"{judged}/accepted/{table}")
        named = right.select(F.lit(table).alias("table_name"), F.col(key_column(table)).alias("row_key"), F.col("_broke").alias("rule"))
        return named.distinct().withColumn("repaired", F.lit(bool(repaired_values(table))))

    def changed(table: str) -> DataFrame:
        """Rejected rows that have something to repair, repaired."""
        values = repaired_values(table)
        differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(value) for c, value in values.items()])
        return rejected(table).filter(differs).withColumns(values)

    couriers = recover("raw_delivery_partners", judge_master("raw_delivery_partners", changed("raw_delivery_partners")))
    parents = accepted("raw_customers").select("customer_id"), accepted("raw_restaurants").select("restaurant_id")
    orders = recover("raw_orders", judge_orders(changed("raw_orders"), *parents))
    lacking = rejected("raw_deliveries").filter("_broke = 'reference'")
    parents = accepted("raw_orders").select("order_id").distinct(), accepted("raw_delivery_partners").select("partner_id")
    deliveries = recover("raw_deliveries", judge_deliveries(lacking, *parents))

    couriers.union(orders).union(deliveries).write.mode("overwrite").parquet(f"{out}/recovered")
    recovered = spark.read.schema(RECOVERED).parquet(f"{out}/recovered")
    left = quarantine.join(recovered, ["table_name", "row_key", "rule"], "left_anti")
    left.write.mode("overwrite").parquet(f"{out}/quarantine")
    return recovered
