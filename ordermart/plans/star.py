"""From raw tables to the star schema: quarantine, six dimensions and the order fact.

The plan stays lazy; nothing here runs an action. Order of work:

1. Exact repeats collapse (partial aggregate before the shuffle).
2. Customers, restaurants and couriers are judged; the accepted rows become dimensions.
3. Orders are judged against the accepted customers and restaurants. The same left joins that
   check the references attach the customer, city and restaurant keys and the commission rate,
   so the fact needs no second pass over those dimensions.
4. Deliveries are reduced to one row per order id; the sound ones get their couriers' keys.
5. The fact is the accepted orders left-joined to these by order id. That join is also the check
   that a delivery's order is accepted, so the fact reads and judges orders and deliveries once.

The quarantine joins the same rows per order id to the accepted orders, to name the broken rules.

The status dimension holds at most the two accepted statuses, so it is the one table that is
always broadcast. Other dimension joins are left to adaptive execution, which broadcasts a side
only after measuring it, and splits a skewed partition (the restaurant holding a tenth of all
orders) in sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators import dimensions as dims
from ordermart.operators.fact import with_delivery_sla, with_order_financials
from ordermart.operators.quality import (
    RULE_COL,
    deliveries_by_order,
    delivery_rejections,
    judge_master,
    judge_orders,
    orders_with_deliveries,
    rejections,
    sorted_deliveries_by_order,
    sound_deliveries,
    split_joined,
)
from ordermart.sources.raw import RAW_SCHEMAS, Raw, distinct_rows

FACT_COLUMNS = [
    ("order_id", "bigint"),
    ("order_date_key", "int"),
    ("customer_key", "bigint"),
    ("restaurant_key", "bigint"),
    ("delivery_partner_key", "bigint"),
    ("location_key", "bigint"),
    ("order_status_key", "bigint"),
    ("order_ts", "timestamp_ntz"),
    ("subtotal_inr", "decimal(10,2)"),
    ("delivery_fee_inr", "decimal(10,2)"),
    ("discount_inr", "decimal(10,2)"),
    ("net_order_value_inr", "decimal(10,2)"),
    ("commission_inr", "decimal(10,2)"),
    ("delivery_minutes", "decimal(10,2)"),
    ("promised_minutes", "int"),
    ("delivery_variance_minutes", "decimal(10,2)"),
    ("is_on_time", "boolean"),
    ("customer_rating", "decimal(2,1)"),
]

DELIVERY_TIMES = ("assigned_ts", "picked_up_ts", "delivered_ts")
# What an accepted order takes from its delivery.
DELIVERY_DETAILS = [c for c, _ in RAW_SCHEMAS["raw_deliveries"] if c != "order_id"] + ["delivery_partner_key"]

STAR_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_restaurant",
    "dim_delivery_partner",
    "dim_location",
    "dim_order_status",
    "fact_order",
)


@dataclass(frozen=True)
class Star:
    """The published warehouse: six dimensions and the order fact."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_restaurant: DataFrame
    dim_delivery_partner: DataFrame
    dim_location: DataFrame
    dim_order_status: DataFrame
    fact_order: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


@dataclass(frozen=True)
class Build:
    """A star together with the quarantine that produced it.

    ``accepted`` holds the accepted distinct raw rows in their raw columns, for reports that
    need attributes the star does not keep (restaurant and courier cities). ``orders`` is the fact
    with its delivery's courier timestamps, and ``identified`` has besides the ids that its keys stand
    for and the customer's city.
    """

    star: Star
    orders: DataFrame
    identified: DataFrame
    accepted: Raw
    quarantine: DataFrame


def _accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col(RULE_COL).isNull())


def entity_dimensions(customers: DataFrame, restaurants: DataFrame, partners: DataFrame) -> dict[str, DataFrame]:
    """The dimensions of accepted customers, restaurants and couriers, and of the former two's cities."""
    return {
        "dim_customer": dims.dim_customer(customers),
        "dim_restaurant": dims.dim_restaurant(restaurants),
        "dim_delivery_partner": dims.dim_delivery_partner(partners),
        "dim_location": dims.dim_location(customers, restaurants),
    }


def master_dimensions(raw: Raw) -> dict[str, DataFrame]:
    """All dimensions that don't depend on orders, from the raw rows."""
    masters = ("raw_customers", "raw_restaurants", "raw_delivery_partners")
    accepted = [_accepted(judge_master(table, raw.tables()[table].distinct())) for table in masters]
    return {"dim_date": dims.dim_date(raw.raw_orders.sparkSession)} | entity_dimensions(*accepted)


def identified_orders(delivered: DataFrame) -> DataFrame:
    """Fact rows with their delivery's times, the ids behind their keys and the customer's city.

    ``delivered`` holds accepted orders beside their delivery, with the keys of both.
    """
    rows = delivered.withColumn("order_status_key", dims.status_key(F.col("order_status"))).withColumn(
        "order_date_key", F.date_format(F.to_date("order_ts"), "yyyyMMdd").cast("int")
    )
    rows = with_delivery_sla(with_order_financials(rows))
    fact_columns = [F.col(c).cast(t).alias(c) for c, t in FACT_COLUMNS]
    return rows.select(*fact_columns, *DELIVERY_TIMES, "customer_id", "restaurant_id", "city", "partner_id")


def build(
    raw: Raw, dims_given: dict[str, DataFrame] | None = None, save: Callable[[DataFrame], DataFrame] | None = None
) -> Build:
    """Judge the raw rows and build the star from the accepted ones.

    ``dims_given`` may supply already built (for instance already written) dimensions by
    table name; they are used as they are instead of being derived again, which both cuts the
    lineage of the fact and keeps surrogate keys stable across incremental loads. A job that writes
    both the fact and the quarantine passes a function ``save`` that keeps the judged orders beside
    their deliveries, so that they are judged and joined once for all uses.
    """
    given = dims_given or {}
    spark = raw.raw_orders.sparkSession
    distinct = distinct_rows(raw)

    customers = judge_master("raw_customers", distinct.raw_customers)
    restaurants = judge_master("raw_restaurants", distinct.raw_restaurants)
    partners = judge_master("raw_delivery_partners", distinct.raw_delivery_partners)
    ok_customers, ok_restaurants, ok_partners = map(_accepted, (customers, restaurants, partners))

    missing = {"dim_customer", "dim_restaurant", "dim_delivery_partner", "dim_location"} - given.keys()
    entities = (entity_dimensions(ok_customers, ok_restaurants, ok_partners) if missing else {}) | given
    dim_customer, dim_restaurant = entities["dim_customer"], entities["dim_restaurant"]
    dim_partner, dim_location = entities["dim_delivery_partner"], entities["dim_location"]

    customer_lookup = dim_customer.select("customer_id", "customer_key", "city").join(
        dim_location, "city"
    )
    restaurant_lookup = dim_restaurant.select("restaurant_id", "restaurant_key", "commission_rate")
    courier_ids, courier_keys = dim_partner.select("partner_id"), dim_partner.select("partner_id", "delivery_partner_key")
    raw_cols = {t: [c for c, _ in cols] for t, cols in RAW_SCHEMAS.items()}
    if save is None:
        orders = judge_orders(distinct.raw_orders, customer_lookup, restaurant_lookup)
        ok_orders = _accepted(orders)
        by_order = deliveries_by_order(raw.raw_deliveries, courier_ids)
        sound = sound_deliveries(by_order).join(courier_keys, "partner_id")
        delivered = ok_orders.join(sound, "order_id", "left")
        ok_deliveries = sound.join(ok_orders.select("order_id"), "order_id", "left_semi").select(*raw_cols["raw_deliveries"])
        rejected_deliveries = delivery_rejections(by_order, ok_orders.select("order_id"))
    else:
        orders = judge_orders(raw.raw_orders, customer_lookup, restaurant_lookup)
        joined = orders_with_deliveries(orders, sorted_deliveries_by_order(raw.raw_deliveries, courier_ids))
        joined = save(joined.join(courier_keys, "partner_id", "left"))
        orders, delivered, rejected_deliveries = split_joined(joined, DELIVERY_DETAILS)
        ok_orders = _accepted(orders)
        ok_deliveries = delivered.filter("partner_id IS NOT NULL").select(*raw_cols["raw_deliveries"]).distinct()
    dim_status = given["dim_order_status"] if "dim_order_status" in given else dims.dim_order_status(ok_orders)

    identified = identified_orders(delivered)
    orders_timed = identified.select(*[c for c, _ in FACT_COLUMNS], *DELIVERY_TIMES)

    accepted = Raw(
        raw_customers=ok_customers.select(*raw_cols["raw_customers"]),
        raw_restaurants=ok_restaurants.select(*raw_cols["raw_restaurants"]),
        raw_delivery_partners=ok_partners.select(*raw_cols["raw_delivery_partners"]),
        raw_orders=ok_orders.select(*raw_cols["raw_orders"]),
        raw_deliveries=ok_deliveries,
    )
    quarantine = reduce(
        DataFrame.unionByName,
        [
            rejections("raw_customers", customers),
            rejections("raw_restaurants", restaurants),
            rejections("raw_delivery_partners", partners),
            rejections("raw_orders", orders),
            rejected_deliveries,
        ],
    )
    star = Star(
        dim_date=given["dim_date"] if "dim_date" in given else dims.dim_date(spark),
        dim_customer=dim_customer,
        dim_restaurant=dim_restaurant,
        dim_delivery_partner=dim_partner,
        dim_location=dim_location,
        dim_order_status=dim_status,
        fact_order=identified.select(*[c for c, _ in FACT_COLUMNS]),
    )
    return Build(star=star, orders=orders_timed, identified=identified, accepted=accepted, quarantine=quarantine)


def build_star(raw: Raw) -> Star:
    """The star schema over the accepted rows of ``raw``."""
    return build(raw).star
