"""Operational analyses beyond the standard reports, over the star and the accepted raw rows.

Same conventions as ``ordermart.plans.reports``: statuses decide delivered and cancelled, the
city is the customer's exact string, values are exact and rounded once. Windows only ever run
over already aggregated rows whose number per partition is bounded by the calendar (months,
days) or by the entity tables, never over raw orders.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.exact import (
    count_when,
    div_round_half_up,
    iso_day_of_week,
    mean2,
    mean_minutes2,
    micros_between,
    month_start,
    months_between_starts,
    pct2,
    pctl2,
    ratio2,
    round2,
    sum_when,
)
from ordermart.operators.quality import CALENDAR_END, CALENDAR_START
from ordermart.plans.reports import delivered_facts, facts, is_cancelled, is_delivered
from ordermart.plans.star import Build, Star
from ordermart.sources.raw import Raw


def monthly_city_kpis(star: Star) -> DataFrame:
    """Monthly scorecard per customer city; cities sum to the monthly totals."""
    d = is_delivered()
    return (
        facts(star, city=True)
        .groupBy(month_start("order_ts").alias("month_start"), "city")
        .agg(
            count_when(d).alias("delivered_orders"),
            count_when(is_cancelled()).alias("cancelled_orders"),
            pct2(count_when(is_cancelled()), F.count(F.lit(1))).alias("cancellation_rate_pct"),
            round2(sum_when(d, "subtotal_inr")).alias("gmv_inr"),
            round2(sum_when(d, "net_order_value_inr")).alias("net_order_value_inr"),
        )
        .orderBy("month_start", "city")
    )


def kpi_rollup_month_city(star: Star) -> DataFrame:
    """Delivered orders and net value per (month, city), per month, and in total.

    ``rollup`` computes the two lower levels in one aggregation; the total is aggregated from
    the month rows, so it exists (with 0 and NULL) even when nothing was delivered.
    """
    rolled = (
        delivered_facts(star, city=True)
        .rollup(month_start("order_ts").alias("month_start"), "city")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum("net_order_value_inr").alias("net"),
            F.grouping_id().alias("_gid"),
        )
    )
    cells = rolled.filter(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, F.lit("month_city")).otherwise(F.lit("month")).alias("level"),
        "month_start",
        F.col("city").cast("string").alias("city"),
        "delivered_orders",
        "net",
    )
    total = (
        cells.filter(F.col("level") == "month")
        .agg(
            F.coalesce(F.sum("delivered_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"),
            F.sum("net").alias("net"),
        )
        .select(
            F.lit("total").alias("level"),
            F.lit(None).cast("date").alias("month_start"),
            F.lit(None).cast("string").alias("city"),
            "delivered_orders",
            "net",
        )
    )
    return cells.unionByName(total).select(
        "level", "month_start", "city", "delivered_orders", round2("net").alias("net_order_value_inr")
    )


def restaurant_monthly_trend(star: Star) -> DataFrame:
    """Per restaurant id and month: delivered volume, net value and growth on the prior month."""
    monthly = (
        delivered_facts(star, restaurant=True)
        .groupBy("restaurant_id", month_start("order_ts").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            round2(F.sum("net_order_value_inr")).alias("net_order_value_inr"),
        )
    )
    w = Window.partitionBy("restaurant_id").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev = F.when(
        prev_month == F.add_months("month_start", -1), F.lag("net_order_value_inr").over(w)
    )
    growth = F.round(
        F.try_divide(
            (F.col("net_order_value_inr") - F.col("prev_month_net_inr")) * F.lit(100),
            F.when(F.col("prev_month_net_inr") != 0, F.col("prev_month_net_inr")),
        ),
        2,
    ).cast("decimal(20,2)")
    return (
        monthly.withColumn("prev_month_net_inr", prev.cast("decimal(20,2)"))
        .withColumn("mom_growth_pct", growth)
        .orderBy("restaurant_id", "month_start")
    )


def cumulative_monthly_gmv(star: Star) -> DataFrame:
    """Monthly GMV and commission with running totals; one row per month, so one small window."""
    monthly = (
        delivered_facts(star)
        .groupBy(month_start("order_ts").alias("month_start"))
        .agg(
            F.sum("subtotal_inr").alias("gmv_inr"),
            F.sum("commission_inr").alias("commission_revenue_inr"),
        )
    )
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month_start",
        F.col("gmv_inr").cast("decimal(20,2)").alias("gmv_inr"),
        F.col("commission_revenue_inr").cast("decimal(20,2)").alias("commission_revenue_inr"),
        F.sum("gmv_inr").over(running).cast("decimal(20,2)").alias("cumulative_gmv_inr"),
        F.sum("commission_revenue_inr").over(running).cast("decimal(20,2)").alias("cumulative_commission_inr"),
    ).orderBy("month_start")


def weekday_hour_demand(star: Star) -> DataFrame:
    """Orders by ISO day of week (Monday 1) and hour of day, for staffing."""
    d = is_delivered()
    return (
        facts(star)
        .groupBy(
            iso_day_of_week("order_ts").alias("iso_day_of_week"),
            F.hour("order_ts").cast("int").alias("hour_of_day"),
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(d).alias("delivered_orders"),
            mean2(F.when(d, F.col("net_order_value_inr"))).alias("avg_net_order_value_inr"),
        )
        .orderBy("iso_day_of_week", "hour_of_day")
    )


def weekend_vs_weekday_kpis(star: Star) -> DataFrame:
    """Weekend (Saturday, Sunday) against weekday business and service figures."""
    d = is_delivered()
    return (
        facts(star)
        .groupBy((F.weekday(F.to_date("order_ts")) >= 5).alias("is_weekend"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(d).alias("delivered_orders"),
            pct2(count_when(is_cancelled()), F.count(F.lit(1))).alias("cancellation_rate_pct"),
            mean2(F.when(d, F.col("net_order_value_inr"))).alias("avg_order_value_inr"),
            mean2(F.when(d, F.col("delivery_minutes"))).alias("avg_delivery_minutes"),
            pct2(count_when(d & F.col("is_on_time")), count_when(d)).alias("on_time_rate_pct"),
        )
        .orderBy("is_weekend")
    )


def cuisine_performance(star: Star) -> DataFrame:
    """Volume, cancellations, value, commission and service per restaurant cuisine."""
    d = is_delivered()
    return (
        facts(star, restaurant=True)
        .groupBy("cuisine")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(d).alias("delivered_orders"),
            pct2(count_when(is_cancelled()), F.count(F.lit(1))).alias("cancellation_rate_pct"),
            round2(sum_when(d, "net_order_value_inr")).alias("net_order_value_inr"),
            round2(sum_when(d, "commission_inr")).alias("commission_revenue_inr"),
            mean2(F.when(d, F.col("delivery_minutes"))).alias("avg_delivery_minutes"),
            pct2(count_when(d & F.col("is_on_time")), count_when(d)).alias("on_time_rate_pct"),
        )
        .orderBy("cuisine")
    )


def vehicle_delivery_performance(star: Star) -> DataFrame:
    """Delivery time and punctuality per courier vehicle type, with the exact 90th percentile."""
    return (
        delivered_facts(star, partner=True)
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            mean2("delivery_minutes").alias("avg_delivery_minutes"),
            pctl2("delivery_minutes", 0.9).alias("p90_delivery_minutes"),
            pct2(count_when(F.col("is_on_time")), F.count(F.lit(1))).alias("on_time_rate_pct"),
            mean2("customer_rating", "decimal(4,2)").alias("avg_customer_rating"),
        )
        .orderBy("vehicle_type")
    )


def restaurant_delivery_percentiles(star: Star) -> DataFrame:
    """Exact median, 90th and 99th percentile delivery minutes per restaurant id.

    One ``percentile`` aggregate computes all three from a single value-count map per
    restaurant; its size is bounded by distinct minute values, so the restaurant holding a
    tenth of all orders costs no more memory than a small one.
    """
    ps = F.percentile("delivery_minutes", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    agg = (
        delivered_facts(star, restaurant=True)
        .filter(F.col("delivery_minutes").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), ps.alias("_p"))
    )

    def pick(i: int):
        return F.round(F.col("_p")[i].cast("decimal(18,6)"), 2).cast("decimal(12,2)")

    return agg.select(
        "restaurant_id",
        "deliveries",
        pick(0).alias("p50_minutes"),
        pick(1).alias("p90_minutes"),
        pick(2).alias("p99_minutes"),
    ).orderBy("restaurant_id")


def restaurant_cancellation_rate(star: Star) -> DataFrame:
    """Cancellation rate per restaurant id, for every restaurant with accepted orders."""
    return (
        facts(star, restaurant=True)
        .groupBy("restaurant_id", "restaurant_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(is_cancelled()).alias("cancelled_orders"),
        )
        .withColumn("cancellation_rate_pct", pct2(F.col("cancelled_orders"), F.col("orders")))
        .orderBy("restaurant_id")
    )


def cross_city_orders(build: Build) -> DataFrame:
    """Orders whose customer city and restaurant city strings differ, per city pair."""
    rest_city = build.accepted.raw_restaurants.select(
        "restaurant_id", F.col("city").alias("restaurant_city")
    )
    d = is_delivered()
    return (
        facts(build.star, city=True, restaurant=True)
        .join(rest_city, "restaurant_id")
        .filter(F.col("city") != F.col("restaurant_city"))
        .groupBy(F.col("city").alias("customer_city"), "restaurant_city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(d).alias("delivered_orders"),
            sum_when(d, "net_order_value_inr").cast("decimal(20,2)").alias("net_order_value_inr"),
        )
        .orderBy("customer_city", "restaurant_city")
    )


def namesake_groups(star: Star) -> DataFrame:
    """Accepted customers sharing exact name and city: the groups name-based reports merge."""
    return (
        star.dim_customer.groupBy("customer_name", "city")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
        )
        .filter(F.col("customers") >= 2)
        .orderBy("customer_name", "city")
    )


def _per_customer(star: Star) -> DataFrame:
    """Per customer key: delivered and cancelled orders and the first delivered date."""
    return facts(star).groupBy("customer_key").agg(
        count_when(is_delivered()).alias("_delivered"),
        count_when(is_cancelled()).alias("_cancelled"),
        F.min(F.when(is_delivered(), F.to_date("order_ts"))).alias("_first_delivered"),
    )


def dormant_customers(star: Star) -> DataFrame:
    """Accepted customers without a delivered order, with their cancelled order count."""
    return (
        star.dim_customer.join(_per_customer(star), "customer_key", "left")
        .filter(F.coalesce(F.col("_delivered"), F.lit(0)) == 0)
        .select(
            "customer_id",
            "signup_date",
            "city",
            F.coalesce(F.col("_cancelled"), F.lit(0)).cast("bigint").alias("cancelled_orders"),
        )
        .orderBy("customer_id")
    )


def signup_conversion(star: Star) -> DataFrame:
    """Per signup month: customers, converted to a delivered order, and mean days to it."""
    days = F.datediff(F.col("_first_delivered"), F.col("signup_date"))
    converted = F.count("_first_delivered")
    return (
        star.dim_customer.join(_per_customer(star), "customer_key", "left")
        .groupBy(month_start("signup_date").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            converted.alias("converted"),
            pct2(converted, F.count(F.lit(1))).alias("conversion_rate_pct"),
            ratio2(F.sum(days), converted).alias("avg_days_to_first_order"),
        )
        .orderBy("signup_month")
    )


def customer_rfm(star: Star, as_of: dt.date = CALENDAR_END) -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value per customer id."""
    return (
        delivered_facts(star, customer=True)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.to_date(F.max("order_ts"))).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("net_order_value_inr").cast("decimal(20,2)").alias("monetary_inr"),
            F.to_date(F.min("order_ts")).alias("first_order_date"),
        )
        .orderBy("customer_id")
    )


def cohort_revenue_retention(star: Star) -> DataFrame:
    """Net value of each first-delivered-month cohort by month, as a share of month 0.

    Values are first summed per (customer, month); the cohort is then the earliest of a
    customer's at most calendar-many months, so the window never sees raw orders.
    """
    per_month = (
        delivered_facts(star)
        .groupBy("customer_key", month_start("order_ts").alias("order_month"))
        .agg(F.sum("net_order_value_inr").alias("_net"))
    )
    cohort = F.min("order_month").over(Window.partitionBy("customer_key"))
    cells = (
        per_month.withColumn("cohort_month", cohort)
        .groupBy(
            "cohort_month",
            months_between_starts("order_month", "cohort_month").alias("months_since_first_order"),
        )
        .agg(F.sum("_net").alias("net_order_value_inr"))
    )
    base = F.max(
        F.when(F.col("months_since_first_order") == 0, F.col("net_order_value_inr"))
    ).over(Window.partitionBy("cohort_month"))
    # Both amounts in hundredths, so that the only rounding is the last one.
    value = F.col("net_order_value_inr").cast("decimal(20,2)") * 10_000 * F.signum(base).cast("int")
    share = div_round_half_up(value * 100, F.abs(base).cast("decimal(20,2)") * 100)
    pct = F.when(base != 0, share / 100).cast("decimal(20,2)")
    return cells.select(
        "cohort_month",
        "months_since_first_order",
        F.col("net_order_value_inr").cast("decimal(20,2)").alias("net_order_value_inr"),
        pct.alias("revenue_retention_pct"),
    ).orderBy("cohort_month", "months_since_first_order")


def repeat_purchase_rate(star: Star) -> DataFrame:
    """Per customer city: buyers, buyers with a second delivered order, and orders per buyer."""
    per_buyer = (
        delivered_facts(star, city=True)
        .groupBy("city", "customer_key")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return (
        per_buyer.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            count_when(F.col("_orders") >= 2).alias("repeat_buyers"),
            F.sum("_orders").alias("_total"),
        )
        .select(
            "city",
            "buyers",
            "repeat_buyers",
            pct2(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate_pct"),
            ratio2(F.col("_total"), F.col("buyers")).alias("avg_orders_per_buyer"),
        )
        .orderBy("city")
    )


def top_restaurants_per_city(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` restaurants with the highest delivered net value in each customer city."""
    per_pair = (
        delivered_facts(star, city=True, restaurant=True)
        .groupBy("city", "restaurant_id")
        .agg(
            F.first("restaurant_name").alias("restaurant_name"),
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum("net_order_value_inr").cast("decimal(20,2)").alias("net_order_value_inr"),
        )
    )
    pos = F.row_number().over(
        Window.partitionBy("city").orderBy(F.col("net_order_value_inr").desc(), "restaurant_id")
    )
    return (
        per_pair.withColumn("position", pos.cast("int"))
        .filter(F.col("position") <= k)
        .select("city", "position", "restaurant_id", "restaurant_name", "delivered_orders", "net_order_value_inr")
        .orderBy("city", "position")
    )


def partner_utilization(star: Star) -> DataFrame:
    """Courier workload per partner id: deliveries, active days and the busiest day."""
    per_day = (
        facts(star, partner=True)
        .groupBy("partner_id", F.to_date("order_ts").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_day.groupBy("partner_id")
        .agg(
            F.sum("_n").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("active_days"),
            F.max("_n").alias("busiest_day_deliveries"),
        )
        .select(
            "partner_id",
            "deliveries",
            "active_days",
            ratio2(F.col("deliveries"), F.col("active_days")).alias("deliveries_per_active_day"),
            "busiest_day_deliveries",
        )
        .orderBy("partner_id")
    )


def late_delivery_hotspots(star: Star, min_deliveries: int = 20) -> DataFrame:
    """(restaurant, hour) cells with at least ``min_deliveries`` deliveries and their late rate."""
    late = ~F.col("is_on_time")
    return (
        delivered_facts(star, restaurant=True)
        .filter(F.col("is_on_time").isNotNull())
        .groupBy("restaurant_id", F.hour("order_ts").cast("int").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            count_when(late).alias("late_deliveries"),
            pct2(count_when(late), F.count(F.lit(1))).alias("late_rate_pct"),
            mean2("delivery_variance_minutes").alias("avg_variance_minutes"),
        )
        .filter(F.col("deliveries") >= min_deliveries)
        .orderBy(F.col("late_rate_pct").desc(), "restaurant_id", "hour_of_day")
    )


def rating_distribution(star: Star) -> DataFrame:
    """Deliveries per (customer city, rating value, NULL included) with the on-time share."""
    return (
        facts(star, city=True)
        .filter(F.col("delivery_minutes").isNotNull())
        .groupBy("city", "customer_rating")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            pct2(count_when(F.col("is_on_time")), F.count(F.lit(1))).alias("on_time_rate_pct"),
        )
        .orderBy("city", "customer_rating")
    )


def discount_impact(star: Star) -> DataFrame:
    """Monthly discounted against full-price orders: volume, cancellations, basket, spend."""
    d = is_delivered()
    return (
        facts(star)
        .groupBy(month_start("order_ts").alias("month_start"), (F.col("discount_inr") > 0).alias("is_discounted"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            pct2(count_when(is_cancelled()), F.count(F.lit(1))).alias("cancellation_rate_pct"),
            mean2(F.when(d, F.col("subtotal_inr"))).alias("avg_subtotal_inr"),
            sum_when(d, "discount_inr").cast("decimal(20,2)").alias("discount_spend_inr"),
            count_when(d & (F.col("net_order_value_inr") < 0)).alias("negative_net_orders"),
        )
        .orderBy("month_start", "is_discounted")
    )


def commission_statement(star: Star) -> DataFrame:
    """Monthly settlement per restaurant id: GMV, commission (per-order rounded) and payout."""
    return (
        delivered_facts(star, restaurant=True)
        .groupBy("restaurant_id", month_start("order_ts").alias("month_start"))
        .agg(
            F.first("restaurant_name").alias("restaurant_name"),
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum("subtotal_inr").cast("decimal(20,2)").alias("gmv_inr"),
            F.sum("commission_inr").cast("decimal(20,2)").alias("commission_inr"),
        )
        .withColumn("payout_inr", (F.col("gmv_inr") - F.col("commission_inr")).cast("decimal(20,2)"))
        .orderBy("restaurant_id", "month_start")
    )


def rolling_7day_city_orders(star: Star) -> DataFrame:
    """Trailing seven calendar days of delivered orders and net value per city and active day."""
    daily = (
        delivered_facts(star, city=True)
        .groupBy("city", F.to_date("order_ts").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders_day"), F.sum("net_order_value_inr").alias("_net"))
    )
    day_no = F.datediff(F.col("order_date"), F.lit(dt.date(1970, 1, 1)))
    trailing = Window.partitionBy("city").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "city",
        "order_date",
        "orders_day",
        F.sum("orders_day").over(trailing).cast("bigint").alias("orders_7d"),
        F.sum("_net").over(trailing).cast("decimal(20,2)").alias("net_7d_inr"),
    ).orderBy("city", "order_date")


def courier_out_of_city_deliveries(build: Build) -> DataFrame:
    """Deliveries by couriers whose home city differs from the restaurant's, per city pair."""
    acc = build.accepted
    return (
        facts(build.star, restaurant=True, partner=True)
        .join(acc.raw_restaurants.select("restaurant_id", F.col("city").alias("restaurant_city")), "restaurant_id")
        .join(acc.raw_delivery_partners.select("partner_id", F.col("city").alias("partner_city")), "partner_id")
        .filter(F.col("partner_city") != F.col("restaurant_city"))
        .groupBy("partner_city", "restaurant_city")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("partner_id").alias("partners"))
        .orderBy("partner_city", "restaurant_city")
    )


def delivery_stage_durations(build: Build) -> DataFrame:
    """Mean minutes to assign, pick up and ride, per customer city, for delivered orders."""
    timed = replace(build.star, fact_order=build.orders.filter(F.col("delivered_ts").isNotNull()))
    f = delivered_facts(timed, city=True)
    assign = micros_between("order_ts", "assigned_ts")
    pickup = micros_between("assigned_ts", "picked_up_ts")
    ride = micros_between("picked_up_ts", "delivered_ts")
    return (
        f.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            mean_minutes2(assign).alias("avg_assign_minutes"),
            mean_minutes2(pickup).alias("avg_pickup_minutes"),
            mean_minutes2(ride).alias("avg_ride_minutes"),
            count_when((assign < 0) | (pickup < 0) | (ride < 0)).alias("negative_stage_rows"),
        )
        .orderBy("city")
    )


def delivery_coverage_gaps(star: Star) -> DataFrame:
    """Per month: delivered orders lacking a delivery record, cancelled ones having one."""
    d, c = is_delivered(), is_cancelled()
    has = F.col("delivery_minutes").isNotNull()
    return (
        facts(star)
        .groupBy(month_start("order_ts").alias("month_start"))
        .agg(
            count_when(d).alias("delivered_orders"),
            count_when(d & ~has).alias("delivered_without_delivery"),
            count_when(c).alias("cancelled_orders"),
            count_when(c & has).alias("cancelled_with_delivery"),
            pct2(count_when(d & has), count_when(d)).alias("coverage_pct"),
        )
        .orderBy("month_start")
    )


def with_prior_maximum(rows: DataFrame, key: str, value: str, name: str, key_bits: int = 64) -> DataFrame:
    """Add the largest ``value`` among the rows with a smaller ``key``; null for the first.

    Keys are cut into ranges of 65,536. What came before a range is the same question over one row
    per range, with keys 16 bits shorter, until so few bits are left that one task can hold every
    range. So no window grows with the data, however sparse the keys are.
    """
    before = F.max(value).over(Window.orderBy(key).rangeBetween(Window.unboundedPreceding, -1))
    if key_bits <= 16:
        return rows.withColumn(name, before)
    part, earlier = f"_part_{key_bits}", f"_earlier_{key_bits}"
    parted = rows.withColumn(part, F.shiftright(key, 16))
    ranges = parted.groupBy(part).agg(F.max(value).alias("_most"))
    ranges = with_prior_maximum(ranges, part, "_most", earlier, key_bits - 16).select(part, earlier)
    inside = Window.partitionBy(part).orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    return (
        parted.join(ranges, part)
        .withColumn(name, F.greatest(F.max(value).over(inside), earlier))
        .drop(part, earlier)
    )


def late_arrival_profile(raw: Raw) -> DataFrame:
    """How late orders arrive relative to arrival (order id) order, per month.

    An order's lateness is the largest order_ts among orders with a smaller id minus its own,
    floored at 0.
    """
    orders = (
        raw.raw_orders.select("order_id", "order_ts")
        .distinct()
        .filter(
            F.col("order_ts").isNotNull()
            & F.to_date("order_ts").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
        )
    )
    seen = with_prior_maximum(orders, "order_id", "order_ts", "_prior")
    lateness_us = F.greatest(micros_between("order_ts", "_prior"), F.lit(0))
    return (
        seen.withColumn("_late_us", F.coalesce(lateness_us, F.lit(0)))
        .groupBy(month_start("order_ts").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_when(F.col("_late_us") > 60 * 60_000_000).alias("late_orders"),
            F.floor(F.max("_late_us") / F.lit(60_000_000)).cast("bigint").alias("max_lateness_minutes"),
        )
        .orderBy("month_start")
    )


def approx_city_delivery_p90(star: Star) -> DataFrame:
    """Approximate 90th-percentile delivery minutes per customer city, with exact counts."""
    from ordermart.operators.approx import approx_percentile_by

    rows = delivered_facts(star, city=True).filter(F.col("delivery_minutes").isNotNull())
    return approx_percentile_by(rows, ["city"], "delivery_minutes", 0.9).select(
        "city", F.col("n").alias("deliveries"), F.col("quantile").alias("p90_minutes_approx")
    )


def approx_monthly_distinct_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with a delivered order per month, with exact volumes."""
    from ordermart.operators.approx import approx_distinct_by

    rows = delivered_facts(star).withColumn("month_start", month_start("order_ts"))
    return approx_distinct_by(rows, ["month_start"], "customer_key", rsd).select(
        "month_start",
        F.col("n").alias("delivered_orders"),
        F.col("distinct_approx").alias("distinct_customers_approx"),
    ).orderBy("month_start")


def approx_top_restaurants(star: Star, share: float = 0.01) -> DataFrame:
    """Restaurants taking at least ``share`` of all delivered orders."""
    from ordermart.operators.approx import heavy_hitters

    rows = delivered_facts(star, restaurant=True).select("restaurant_id")
    return heavy_hitters(rows, "restaurant_id", share).select(
        "restaurant_id", F.col("count").alias("delivered_orders_approx")
    )


def stratified_order_sample(star: Star, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the accepted orders of every customer city, reproducible by seed."""
    from ordermart.operators.approx import stratified_sample

    rows = facts(star, city=True).select("order_id", "city")
    return stratified_sample(rows, "city", "order_id", fraction, seed)


def city_spelling_variants(raw: Raw) -> DataFrame:
    """Raw city strings that differ only by case, surrounding blanks or Unicode encoding.

    The canonical form (trimmed, NFC, lower case) needs Unicode normalization, which Spark
    lacks; it is computed by a vectorized pandas UDF on the distinct city strings only.
    """
    from ordermart.functions.text import canonical_city

    def uses(df: DataFrame, name: str) -> DataFrame:
        return (
            df.distinct()
            .filter(F.col("city").isNotNull())
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias(name))
        )

    per_city = (
        uses(raw.raw_customers, "customers")
        .join(uses(raw.raw_restaurants, "restaurants"), "city", "full")
        .join(uses(raw.raw_delivery_partners, "partners"), "city", "full")
        .na.fill(0, ["customers", "restaurants", "partners"])
        .withColumn("canonical_city", canonical_city(F.col("city")))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical_city"))
    return (
        per_city.withColumn("_variants", variants)
        .filter(F.col("_variants") >= 2)
        .select(
            "canonical_city",
            "city",
            F.col("customers").cast("bigint").alias("customers"),
            F.col("restaurants").cast("bigint").alias("restaurants"),
            F.col("partners").cast("bigint").alias("partners"),
        )
        .orderBy("canonical_city", "city")
    )
