"""Order measures: money (net value, commission) and delivery service (minutes, lateness).

Money is decimal throughout. Minutes come from exact microsecond differences, rounded once
with halves away from zero; on-time compares the unrounded timestamps, deadline included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.exact import MICROS_PER_MINUTE, micros_between, minutes2


def net_order_value(subtotal: Column, fee: Column, discount: Column) -> Column:
    """subtotal + fee - discount, exact; may be negative."""
    return (subtotal + fee - discount).cast("decimal(10,2)")


def commission(subtotal: Column, rate: Column) -> Column:
    """subtotal x rate, rounded once to two places, halves away from zero."""
    return F.round(subtotal * rate, 2).cast("decimal(10,2)")


def with_order_financials(df: DataFrame, rate: str = "commission_rate") -> DataFrame:
    """Add ``net_order_value_inr`` and ``commission_inr`` to orders carrying a rate column."""
    return df.withColumn(
        "net_order_value_inr",
        net_order_value(F.col("subtotal_inr"), F.col("delivery_fee_inr"), F.col("discount_inr")),
    ).withColumn("commission_inr", commission(F.col("subtotal_inr"), F.col(rate)))


def delivery_measures(
    order_ts: Column, delivered_ts: Column, promised_minutes: Column
) -> dict[str, Column]:
    """delivery_minutes, delivery_variance_minutes and is_on_time of one delivery.

    With m the exact elapsed minutes, minutes = round(m, 2) and variance = round(m - promise, 2);
    on time means delivered_ts <= order_ts + promise minutes, in exact microseconds.
    """
    us = micros_between(order_ts, delivered_ts)
    promise_us = promised_minutes.cast("bigint") * F.lit(MICROS_PER_MINUTE)
    return {
        "delivery_minutes": minutes2(us),
        "delivery_variance_minutes": minutes2(us - promise_us),
        "is_on_time": us <= promise_us,
    }


def with_delivery_sla(df: DataFrame) -> DataFrame:
    """Add the three delivery measures; all NULL where the row has no delivery."""
    m = delivery_measures(F.col("order_ts"), F.col("delivered_ts"), F.col("promised_minutes"))
    for name, expr in m.items():
        df = df.withColumn(name, expr)
    return df
