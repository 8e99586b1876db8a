"""Daily order forecasts per city: a recent level times a weekly season.

Level and season are weighted means in which a day counts half as much as one HALF_LIFE_DAYS
later. The season of a city is drawn towards that of all cities together, as if PRIOR_ORDERS more
orders had followed the common one. So a small city borrows the week of the others, while a large
one keeps its own. All cities are fitted by the same few aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 14
PRIOR_ORDERS = 200


def city_demand_forecast(
    orders: DataFrame, start: dt.date, days: int, half_life: float = HALF_LIFE_DAYS, prior: float = PRIOR_ORDERS
) -> DataFrame:
    """Expected orders of each city on each of the ``days`` from ``start`` on.

    orders: city, order_ts, one row per order; those from ``start`` on are ignored. Returns city,
    order_date, predicted_orders for every city with an earlier order. A city's history begins with
    its first order, and its days without orders count as 0.
    """
    past = orders.filter(F.col("order_ts") < F.lit(start))
    daily = past.groupBy("city", F.to_date("order_ts").alias("day")).agg(F.count("*").alias("orders"))
    history = daily.groupBy("city").agg(F.min("day").alias("first"))
    last = F.lit(start - dt.timedelta(days=1))
    history = history.select("city", F.explode(F.sequence("first", last)).alias("day")).join(daily, ["city", "day"], "left")
    weight = F.pow(F.lit(0.5), F.datediff(last, "day") / F.lit(half_life))
    history = history.select("city", F.weekday("day").alias("weekday"), weight.alias("weight"), (weight * F.coalesce("orders", F.lit(0))).alias("orders"))
    # Seven rows per city from here on.
    week = history.groupBy("city", "weekday").agg(F.sum("weight").alias("weight"), F.sum("orders").alias("orders"))
    level = week.groupBy("city").agg((F.sum("orders") / F.sum("weight")).alias("level"))
    week = week.join(level, "city").withColumn("expected", F.col("weight") * F.col("level"))
    common = week.groupBy("weekday").agg((F.sum("orders") / F.sum("expected")).alias("common"))
    ahead = level.withColumn("order_date", F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))))
    ahead = ahead.withColumn("weekday", F.weekday("order_date")).join(F.broadcast(common), "weekday", "left")
    ahead = ahead.join(week.select("city", "weekday", "orders", "expected"), ["city", "weekday"], "left").na.fill(0.0, ["orders", "expected"])
    share = F.coalesce("common", F.lit(1.0))
    season = (F.col("orders") + prior * share) / (F.col("expected") + prior)
    return ahead.select("city", "order_date", (F.col("level") * season).alias("predicted_orders"))
