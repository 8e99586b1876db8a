"""Couriers that a city needs at once, delivery times it can promise, and where spending comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.exact import MICROS_PER_MINUTE, count_when, micros_between, month_start, pct2, ratio2
from ordermart.plans.reports import delivered_facts
from ordermart.plans.star import Build, Star
from ordermart.session import written


def peak_deliveries_in_progress(build: Build) -> DataFrame:
    """The most deliveries under way at one moment, per customer city and day, and when first reached.

    A delivery is under way from assigned_ts up to, but without, delivered_ts. It is cut at midnight,
    so each day is counted on its own, and only the changes at each instant are added up in order.
    """
    cities = build.accepted.raw_orders.select("order_id", "customer_id").join(build.star.dim_customer.select("customer_id", "city"), "customer_id")
    trips = build.accepted.raw_deliveries.filter("delivered_ts > assigned_ts").join(cities, "order_id")
    last = F.to_date(F.col("delivered_ts") - F.expr("INTERVAL '0.000001' SECOND"))
    days = trips.withColumn("activity_date", F.explode(F.sequence(F.to_date("assigned_ts"), last)))
    midnight = F.col("activity_date").cast("timestamp_ntz")
    starts = F.struct(F.greatest("assigned_ts", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("delivered_ts").alias("at"), F.lit(-1).alias("change"))
    events = days.select("city", "activity_date", F.explode(F.array(starts, ends)).alias("event")).select("city", "activity_date", "event.*")
    events = events.filter(F.to_date("at") == F.col("activity_date"))
    changes = events.groupBy("city", "activity_date", "at").agg(F.sum("change").alias("change"))
    busy = F.sum("change").over(Window.partitionBy("city", "activity_date").orderBy("at"))
    peak = F.min(F.struct((-F.col("busy")).alias("less"), "at"))
    peaks = changes.withColumn("busy", busy).groupBy("city", "activity_date").agg(peak.alias("peak"))
    return peaks.select("city", "activity_date", (-F.col("peak.less")).alias("peak_deliveries"), F.col("peak.at").alias("peak_start"))


def delivery_promise_plan(build: Build, kept_pct: int = 90) -> DataFrame:
    """The minutes each city could have promised, judged by earlier months and tried on each month.

    planned_minutes is the smallest whole number, at least 1, within which ``kept_pct`` percent of
    the city's deliveries of all earlier months arrived. Months without earlier deliveries are left
    out. Deliveries are counted by whole minutes first, so later steps see one row for each minute.
    """
    orders = build.orders.join(delivered_facts(build.star).select("order_id"), "order_id", "left_semi").filter("delivered_ts IS NOT NULL")
    orders = orders.join(build.star.dim_location, "location_key").withColumn("month_start", month_start("order_ts"))
    needed = F.greatest(F.ceil(micros_between("order_ts", "delivered_ts") / F.lit(MICROS_PER_MINUTE)), F.lit(1)).cast("int")
    counts = orders.groupBy("city", "month_start", needed.alias("minutes")).agg(
        F.count("*").alias("deliveries"), count_when(F.col("is_on_time")).alias("on_time"), F.sum("promised_minutes").alias("promised")
    )
    counts = written(counts, "minutes")
    months = counts.select("city", "month_start").distinct()
    past = counts.select("city", F.col("month_start").alias("earlier"), "minutes", "deliveries").join(months, "city").filter("earlier < month_start")
    past = past.groupBy("city", "month_start", "minutes").agg(F.sum("deliveries").alias("deliveries"))
    month = Window.partitionBy("city", "month_start")
    enough = F.sum("deliveries").over(month.orderBy("minutes")) * 100 >= F.sum("deliveries").over(month) * kept_pct
    planned = past.withColumn("enough", enough).filter("enough").groupBy("city", "month_start").agg(F.min("minutes").alias("planned_minutes"))
    total = F.sum("deliveries")
    return counts.join(planned, ["city", "month_start"]).groupBy("city", "month_start", "planned_minutes").agg(
        total.alias("deliveries"),
        pct2(F.sum(F.when(F.col("minutes") <= F.col("planned_minutes"), F.col("deliveries")).otherwise(0)), total).alias("planned_on_time_pct"),
        pct2(F.sum("on_time"), total).alias("actual_on_time_pct"),
        ratio2(F.sum("promised"), total).alias("avg_promised_minutes"),
    )


def net_value_bridge(star: Star) -> DataFrame:
    """Each month's change in delivered net order value, by what its customers did.

    Customers are new (never active before), returned (not active the month before), growing or
    shrinking (active in both months) or lost (active the month before only). opening_inr and the
    five changes add up to closing_inr. Months without orders between the first and last are listed.
    """
    orders = delivered_facts(star).join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
    months = orders.groupBy("customer_id", month_start("order_ts").alias("month_start")).agg(F.sum("net_order_value_inr").alias("now"))
    first = F.min("month_start").over(Window.partitionBy("customer_id")) == F.col("month_start")
    months = months.withColumn("first", first)
    follows = months.select("customer_id", F.add_months("month_start", 1).alias("month_start"), F.col("now").alias("before"))
    pairs = months.join(follows, ["customer_id", "month_start"], "full")
    change = F.col("now") - F.col("before")
    stays = F.col("now").isNotNull() & F.col("before").isNotNull()
    values = {
        "opening_inr": F.col("before"),
        "new_inr": F.when(F.col("first"), F.col("now")),
        "returned_inr": F.when(~F.col("first") & F.col("before").isNull(), F.col("now")),
        "growth_inr": F.when(stays & (change > 0), change),
        "decline_inr": F.when(stays & (change < 0), change),
        "lost_inr": F.when(F.col("now").isNull(), -F.col("before")),
        "closing_inr": F.col("now"),
    }
    sums = pairs.groupBy("month_start").agg(*(F.sum(value).alias(name) for name, value in values.items()))
    # One row per month from here on.
    span = months.agg(F.min("month_start").alias("low"), F.max("month_start").alias("high"))
    calendar = span.filter("low IS NOT NULL").select(F.explode(F.expr("sequence(low, high, INTERVAL 1 MONTH)")).alias("month_start"))
    money = [F.coalesce(name, F.lit(0)).cast("decimal(20,2)").alias(name) for name in values]
    return calendar.join(sums, "month_start", "left").select("month_start", *money)
