"""Dimension builders: calendar, customer, restaurant, courier, city and status.

Each entity dimension copies the accepted rows unchanged (no trimming, re-casing or Unicode
normalization) and adds a dense surrogate key. Cities and statuses are the distinct exact
strings found on accepted rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.keys import with_dense_key
from ordermart.operators.quality import CALENDAR_END, CALENDAR_START


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``date_key`` is the date as yyyymmdd; ``month_name`` reads like ``Jan 2025``;
    ``day_of_week`` is the English day name blank-padded to nine characters; Saturday and
    Sunday are the weekend. The row count is fixed by the bounds, not by the data.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.trunc("full_date", "month").alias("month_start"),
        F.date_format("full_date", "MMM yyyy").alias("month_name"),
        F.year("full_date").cast("int").alias("calendar_year"),
        F.month("full_date").cast("int").alias("calendar_month"),
        F.rpad(F.date_format("full_date", "EEEE"), 9, " ").alias("day_of_week"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
    )


def dim_customer(accepted_customers: DataFrame) -> DataFrame:
    """Key, id, name, signup date and city of every accepted customer."""
    cols = accepted_customers.select("customer_id", "customer_name", "signup_date", "city")
    return with_dense_key(cols, "customer_id", "customer_key")


def dim_restaurant(accepted_restaurants: DataFrame) -> DataFrame:
    """Key, id, name, cuisine and commission rate of every accepted restaurant."""
    cols = accepted_restaurants.select("restaurant_id", "restaurant_name", "cuisine", "commission_rate")
    return with_dense_key(cols, "restaurant_id", "restaurant_key")


def dim_delivery_partner(accepted_partners: DataFrame) -> DataFrame:
    """Key, id, name and vehicle of every accepted delivery partner."""
    cols = accepted_partners.select("partner_id", "partner_name", "vehicle_type")
    return with_dense_key(cols, "partner_id", "delivery_partner_key")


def dim_location(accepted_customers: DataFrame, accepted_restaurants: DataFrame) -> DataFrame:
    """Distinct exact city strings of accepted customers and restaurants (couriers excluded).

    Each side is deduplicated before the union, so only distinct cities per map task reach the
    shuffle.
    """
    cities = (
        accepted_customers.select("city")
        .distinct()
        .unionByName(accepted_restaurants.select("city").distinct())
        .distinct()
    )
    return with_dense_key(cities, "city", "location_key")


# Surrogate keys of the two declared order statuses. Fixed, so the fact can carry the key
# without joining a table derived from its own accepted orders.
STATUS_KEYS = {"Delivered": 1, "Cancelled": 2}


def status_key(status: Column) -> Column:
    """The surrogate key of an accepted order status."""
    expr = F.lit(None).cast("bigint")
    for name, key in reversed(list(STATUS_KEYS.items())):
        expr = F.when(status == F.lit(name), F.lit(key).cast("bigint")).otherwise(expr)
    return expr


def all_statuses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k, n) for n, k in STATUS_KEYS.items()], "order_status_key bigint, status_name string"
    )


def dim_order_status(accepted_orders: DataFrame) -> DataFrame:
    """The statuses that accepted orders carry: at most Delivered (key 1) and Cancelled (key 2).

    Delivered orders exist in any live marketplace, so the keys are 1..N in practice; only an
    input whose accepted orders are all cancelled leaves a single row keyed 2.
    """
    present = accepted_orders.select(F.col("order_status").alias("status_name")).distinct()
    return all_statuses(accepted_orders.sparkSession).join(F.broadcast(present), "status_name", "left_semi").select(
        "order_status_key", "status_name"
    )
