"""The ten standard reports, each a function of the published star.

"Delivered" and "cancelled" always mean the order's status, never whether a delivery row
exists. An order's city is its customer's city string, exact. Money, means, rates and the 90th
percentile are computed exactly and rounded once to two places, halves away from zero (see
``ordermart.functions.exact``). Each report ends with the sort its readers expect; tied rows are
further ordered by the group keys so that the output is repeatable.

Reports read only the fact columns they use (Parquet column pruning) and take status names
from the fixed two-row status mapping by broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.exact import (
    count_when,
    mean2,
    month_start,
    months_between_starts,
    pct2,
    pctl2,
    round2,
    sum_when,
)
from ordermart.operators.dimensions import STATUS_KEYS, all_statuses
from ordermart.plans.star import Star

DELIVERED = "Delivered"
CANCELLED = "Cancelled"


def is_delivered() -> Column:
    return F.col("status_name") == F.lit(DELIVERED)


def is_cancelled() -> Column:
    return F.col("status_name") == F.lit(CANCELLED)


def facts(
    star: Star,
    *,
    city: bool = False,
    restaurant: bool = False,
    partner: bool = False,
    customer: bool = False,
) -> DataFrame:
    """The fact with its status name and, on request, the customer's city and entity attributes."""
    # Status keys are fixed for the two declared statuses, so names come from that mapping
    # rather than from a dimension derived again from the accepted orders.
    statuses = all_statuses(star.fact_order.sparkSession)
    f = star.fact_order.join(F.broadcast(statuses), "order_status_key")
    if city:
        f = f.join(star.dim_location.select("location_key", "city"), "location_key")
    if restaurant:
        f = f.join(
            star.dim_restaurant.select("restaurant_key", "restaurant_id", "restaurant_name", "cuisine"),
            "restaurant_key",
        )
    if partner:
        f = f.join(
            star.dim_delivery_partner.select(
                "delivery_partner_key", "partner_id", "partner_name", "vehicle_type"
            ),
            "delivery_partner_key",
        )
    if customer:
        f = f.join(
            star.dim_customer.select(
                "customer_key", "customer_id", "customer_name", F.col("signup_date")
            ),
            "customer_key",
        )
    return f


def delivered_facts(star: Star, **attrs: bool) -> DataFrame:
    """Facts of delivered orders. The filter is on the fact's own status key, so it reaches the
    Parquet scan of a stored fact (row-group pruning) before any join."""
    delivered = star.fact_order.filter(F.col("order_status_key") == F.lit(STATUS_KEYS[DELIVERED]))
    return facts(Star(**{**star.tables(), "fact_order": delivered}), **attrs)


def status_coverage(star: Star) -> DataFrame:
    """Orders per status and how many of them carry delivery data."""
    return (
        facts(star)
        .groupBy("status_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("delivery_minutes").alias("orders_with_delivery_data"),
        )
        .orderBy(F.col("orders").desc(), "status_name")
    )


def entity_counts(star: Star) -> DataFrame:
    """Rows of the customer, restaurant and courier dimensions and of the fact: always 4 rows."""
    parts = [
        ("customers", star.dim_customer),
        ("restaurants", star.dim_restaurant),
        ("delivery partners", star.dim_delivery_partner),
        ("orders", star.fact_order),
    ]
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("entity"), "records")
            for name, df in parts
        ],
    )


def city_sales(star: Star) -> DataFrame:
    """Delivered orders and net value per customer city; an all-cancelled city shows 0 and NULL."""
    return (
        facts(star, city=True)
        .groupBy("city")
        .agg(
            count_when(is_delivered()).alias("delivered_orders"),
            round2(sum_when(is_delivered(), "net_order_value_inr")).alias("net_order_value_inr"),
        )
        .orderBy(F.col("net_order_value_inr").desc_nulls_first(), "city")
    )


def restaurant_cancellations(star: Star) -> DataFrame:
    """Cancelled orders per restaurant name (namesakes merge); every name with one appears."""
    return (
        facts(star, restaurant=True)
        .filter(is_cancelled())
        .groupBy("restaurant_name")
        .agg(F.count(F.lit(1)).alias("cancelled_orders"))
        .orderBy(F.col("cancelled_orders").desc(), "restaurant_name")
    )


def monthly_kpis(star: Star) -> DataFrame:
    """Monthly scorecard: volumes, cancellation rate, GMV, net value, commission, mean order."""
    d = is_delivered()
    return (
        facts(star)
        .groupBy(month_start("order_ts").alias("month_start"))
        .agg(
            count_when(d).alias("delivered_orders"),
            count_when(is_cancelled()).alias("cancelled_orders"),
            pct2(count_when(is_cancelled()), F.count(F.lit(1))).alias("cancellation_rate_pct"),
            round2(sum_when(d, "subtotal_inr")).alias("gmv_inr"),
            round2(sum_when(d, "net_order_value_inr")).alias("net_order_value_inr"),
            round2(sum_when(d, "commission_inr")).alias("commission_revenue_inr"),
            mean2(F.when(d, F.col("net_order_value_inr"))).alias("avg_order_value_inr"),
        )
        .orderBy("month_start")
    )


def city_delivery_performance(star: Star, p: float = 0.9) -> DataFrame:
    """Delivered orders per customer city: volume, mean and p90 minutes, on-time rate, rating.

    A delivered order without delivery data counts in the volume and as not on time, but not
    in the mean or the percentile.
    """
    return (
        delivered_facts(star, city=True)
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            mean2("delivery_minutes").alias("avg_delivery_minutes"),
            pctl2("delivery_minutes", p).alias("p90_delivery_minutes"),
            pct2(count_when(F.col("is_on_time")), F.count(F.lit(1))).alias("on_time_rate_pct"),
            mean2("customer_rating", "decimal(4,2)").alias("avg_customer_rating"),
        )
        .orderBy(
            F.col("on_time_rate_pct").asc_nulls_last(),
            F.col("avg_delivery_minutes").desc_nulls_first(),
            "city",
        )
    )


def restaurant_performance(star: Star, min_orders: int = 10) -> DataFrame:
    """Per (restaurant name, cuisine) with at least ``min_orders`` delivered orders."""
    return (
        delivered_facts(star, restaurant=True)
        .groupBy("restaurant_name", "cuisine")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            round2(F.sum("net_order_value_inr")).alias("net_order_value_inr"),
            mean2("delivery_minutes").alias("avg_delivery_minutes"),
            mean2("customer_rating", "decimal(4,2)").alias("avg_rating"),
        )
        .filter(F.col("delivered_orders") >= min_orders)
        .orderBy(F.col("net_order_value_inr").desc_nulls_first(), "restaurant_name", "cuisine")
    )


def customer_active_months(star: Star, key: str = "customer_key") -> DataFrame:
    """Per customer: the cohort month (first delivered month) and each active month.

    Months are gathered as a set per customer; the partial aggregate keeps at most one entry
    per month per customer before the shuffle, so a customer with very many orders costs no
    more than one with an order every month. Returns (key, cohort_month, order_month).
    """
    per_customer = (
        delivered_facts(star)
        .groupBy(key)
        .agg(F.collect_set(month_start("order_ts")).alias("_months"))
    )
    return per_customer.select(
        key,
        F.array_min("_months").alias("cohort_month"),
        F.explode("_months").alias("order_month"),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Share of each first-delivered-month cohort active in each later month."""
    cells = (
        customer_active_months(star)
        .groupBy(
            "cohort_month",
            months_between_starts("order_month", "cohort_month").alias("months_since_first_order"),
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every member is active in the cohort month, so the offset-0 cell is the cohort size.
    size = F.max(F.when(F.col("months_since_first_order") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("cohort_customers", size)
        .withColumn(
            "retention_rate_pct", pct2(F.col("active_customers"), F.col("cohort_customers"))
        )
        .orderBy("cohort_month", "months_since_first_order")
    )


def partner_ranking(star: Star) -> DataFrame:
    """Couriers ranked inside each customer city by rounded on-time rate, then volume."""
    perf = (
        delivered_facts(star, city=True, partner=True)
        .groupBy("city", "partner_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            pct2(count_when(F.col("is_on_time")), F.count(F.lit(1))).alias("on_time_rate_pct"),
            mean2("delivery_minutes").alias("avg_delivery_minutes"),
        )
    )
    rank = F.dense_rank().over(
        Window.partitionBy("city").orderBy(
            F.col("on_time_rate_pct").desc_nulls_first(), F.col("deliveries").desc()
        )
    )
    return perf.withColumn("city_rank", rank.cast("int")).orderBy("city", "city_rank", "partner_name")


def customer_lifetime_value(star: Star) -> DataFrame:
    """Per (customer name, customer city): delivered orders, total and mean net, latest date."""
    return (
        delivered_facts(star, city=True, customer=True)
        .groupBy("customer_name", "city")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            round2(F.sum("net_order_value_inr")).alias("lifetime_net_order_value_inr"),
            mean2("net_order_value_inr").alias("avg_order_value_inr"),
            F.to_date(F.max("order_ts")).alias("most_recent_order_date"),
        )
        .orderBy(F.col("lifetime_net_order_value_inr").desc_nulls_first(), "customer_name", "city")
    )


STANDARD_REPORTS = {
    "status_coverage": status_coverage,
    "entity_counts": entity_counts,
    "city_sales": city_sales,
    "restaurant_cancellations": restaurant_cancellations,
    "monthly_kpis": monthly_kpis,
    "city_delivery_performance": city_delivery_performance,
    "restaurant_performance": restaurant_performance,
    "cohort_retention": cohort_retention,
    "partner_ranking": partner_ranking,
    "customer_lifetime_value": customer_lifetime_value,
}
