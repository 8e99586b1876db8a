"""Validation of the raw layer: row judging for the quarantine, and whole-table checks.

Two families live here.

* Judging (``judge_*``) tags every distinct raw row with the first rule it breaks, trying the
  rules in a fixed order: ``not_null``, ``domain``, ``calendar``, ``reference``,
  ``duplicate_key``. A NULL rule means the row is accepted. References point at *accepted*
  parent rows, so the judges run parents first. They take the parents as lookup DataFrames,
  which lets the warehouse resolve surrogate keys in the same join that checks the reference.
* Checks (``check_*``, ``integrity_report``) count or list constraint violations on the rows as
  given, repeats included, without changing anything.

Strings are compared exactly: case, surrounding blanks and Unicode form all matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.raw import RAW_SCHEMAS, Raw, key_column

# Accepted values of the enumerated columns, as declared by the raw schema.
ORDER_STATUSES = ("Delivered", "Cancelled")
VEHICLE_TYPES = ("Bike", "Scooter", "Bicycle")

# The warehouse calendar: first and last day an order may be dated.
CALENDAR_START = dt.date(2024, 11, 1)
CALENDAR_END = dt.date(2025, 6, 30)

RULES = ("not_null", "domain", "calendar", "reference", "duplicate_key")
RULE_COL = "_rule"

# Columns that may be NULL; every other raw column is required.
OPTIONAL_COLUMNS = {("raw_deliveries", "customer_rating")}


def required_columns(table: str) -> list[str]:
    return [c for c, _ in RAW_SCHEMAS[table] if (table, c) not in OPTIONAL_COLUMNS]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _broken(cond: Column) -> Column:
    """A rule predicate that treats NULL (unknown) as not broken."""
    return F.coalesce(cond, F.lit(False))


def first_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose predicate is true, else NULL."""
    expr = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        expr = F.when(_broken(broken), F.lit(name)).otherwise(expr)
    return expr


def _rank(rule: Column) -> Column:
    """The place of a rule in ``RULES``, from 1; null for no rule."""
    return F.array_position(F.array(*[F.lit(r) for r in RULES]), rule).cast("int")


def any_null(table: str) -> Column:
    return _any([F.col(c).isNull() for c in required_columns(table)])


# Value rules, per (table, column): a predicate that is true when a non-NULL value breaks it.
def domain_rules() -> dict[tuple[str, str], Column]:
    return {
        ("raw_restaurants", "commission_rate"): ~F.col("commission_rate").between(0, 1),
        ("raw_delivery_partners", "vehicle_type"): ~F.col("vehicle_type").isin(*VEHICLE_TYPES),
        ("raw_orders", "order_status"): ~F.col("order_status").isin(*ORDER_STATUSES),
        ("raw_orders", "subtotal_inr"): F.col("subtotal_inr") < 0,
        ("raw_orders", "delivery_fee_inr"): F.col("delivery_fee_inr") < 0,
        ("raw_orders", "discount_inr"): F.col("discount_inr") < 0,
        ("raw_deliveries", "promised_minutes"): F.col("promised_minutes") <= 0,
        ("raw_deliveries", "customer_rating"): ~F.col("customer_rating").between(1, 5),
    }


def domain_broken(table: str) -> Column:
    return _any([_broken(p) for (t, _c), p in domain_rules().items() if t == table])


def outside_calendar(ts: Column | str = "order_ts") -> Column:
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return ~d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


# Foreign keys between raw tables: (child table, column, parent table, parent column).
REFERENCES = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_orders", "restaurant_id", "raw_restaurants", "restaurant_id"),
    ("raw_deliveries", "order_id", "raw_orders", "order_id"),
    ("raw_deliveries", "partner_id", "raw_delivery_partners", "partner_id"),
)


# --------------------------------------------------------------------------------------------
# Judging distinct rows for the quarantine
# --------------------------------------------------------------------------------------------


def judge_master(table: str, rows: DataFrame) -> DataFrame:
    """Tag distinct customer, restaurant or courier rows with their first broken rule."""
    rules = [("not_null", any_null(table))]
    if table != "raw_customers":
        rules.append(("domain", domain_broken(table)))
    return rows.withColumn(RULE_COL, first_rule(rules))


def judge_orders(orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Tag distinct order rows; ``customers`` and ``restaurants`` hold the accepted parents.

    Each lookup carries its id plus any columns the caller wants attached (surrogate keys,
    commission rate); an order whose id finds no accepted parent breaks ``reference``.
    """
    c_mark, r_mark = "_customer_found", "_restaurant_found"
    joined = orders.join(
        customers.withColumn(c_mark, F.lit(True)), "customer_id", "left"
    ).join(restaurants.withColumn(r_mark, F.lit(True)), "restaurant_id", "left")
    rule = first_rule(
        [
            ("not_null", any_null("raw_orders")),
            ("domain", domain_broken("raw_orders")),
            ("calendar", outside_calendar("order_ts")),
            ("reference", F.col(c_mark).isNull() | F.col(r_mark).isNull()),
        ]
    )
    return joined.withColumn(RULE_COL, rule).drop(c_mark, r_mark)


def judge_deliveries(
    deliveries: DataFrame, orders: DataFrame, partners: DataFrame
) -> DataFrame:
    """Tag distinct delivery rows; ``orders`` and ``partners`` hold the accepted parents.

    An order id carried by two or more distinct rows breaks ``duplicate_key`` on all of them;
    such an order id is reported once, under the earliest rule any of its rows breaks, and none
    of its rows is accepted. The per-id row count is a partial aggregate joined back, so a hot
    id is split by the adaptive skew join instead of landing whole in one window task.
    """
    o_mark, p_mark = "_order_found", "_partner_found"
    per_id = deliveries.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows_for_id"))
    joined = (
        deliveries.join(per_id, "order_id", "left")
        .join(orders.withColumn(o_mark, F.lit(True)), "order_id", "left")
        .join(partners.withColumn(p_mark, F.lit(True)), "partner_id", "left")
    )
    rule = first_rule(
        [
            ("not_null", any_null("raw_deliveries")),
            ("domain", domain_broken("raw_deliveries")),
            ("reference", F.col(o_mark).isNull() | F.col(p_mark).isNull()),
            ("duplicate_key", F.col("_rows_for_id") >= 2),
        ]
    )
    # A row of a repeated id that breaks nothing else still breaks duplicate_key.
    return joined.withColumn(RULE_COL, rule).drop(o_mark, p_mark)


def _ranked_deliveries(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Delivery rows with the place in ``RULES`` of the first rule that the row or its courier breaks."""
    p_mark = "_partner_found"
    rule = first_rule(
        [
            ("not_null", any_null("raw_deliveries")),
            ("domain", domain_broken("raw_deliveries")),
            ("reference", F.col(p_mark).isNull()),
        ]
    )
    return deliveries.join(partners.withColumn(p_mark, F.lit(True)), "partner_id", "left").withColumn("_rank", _rank(rule))


def _per_order(others: list[str], over: Callable[[Column], Column] = lambda found: found) -> list[Column]:
    """What ``deliveries_by_order`` tells of an order id besides the id."""
    least, most = (lambda c: over(F.min(c))), (lambda c: over(F.max(c)))
    # Only minima and maxima: without a use for _rank, Spark then leaves the join to the couriers out.
    same = [least(c).eqNullSafe(most(c)) & (least(F.col(c).isNull()) == most(F.col(c).isNull())) for c in others]
    return [*[least(c).alias(c) for c in others], reduce(lambda a, b: a & b, same).alias("_same"), least("_rank").alias("_rank")]


def deliveries_by_order(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """One row per order id, for the fact and the quarantine alike.

    ``deliveries`` are rows as given, ``partners`` holds the accepted couriers. The raw columns hold
    the delivery if ``_same`` says that all rows of the id equal each other; ``_rank`` is the place in
    ``RULES`` of the first rule that one of them breaks by itself or by its courier, else null. One
    aggregate collapses exact repeats and leaves the result partitioned for a join to the orders.
    """
    others = [c for c in deliveries.columns if c != "order_id"]
    per_id = _ranked_deliveries(deliveries, partners).groupBy("order_id").agg(*_per_order(others))
    return per_id.select(*deliveries.columns, "_same", "_rank")


def sorted_deliveries_by_order(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """The rows of ``deliveries_by_order``, for jobs that join all of them to the orders.

    Nearly every delivery has an order id of its own, so an aggregate would hold them all with a
    minimum and a maximum of each column. Sorting holds the rows alone, and the join needs it anyway.
    """
    ids = Window.partitionBy("order_id")
    others = [c for c in deliveries.columns if c != "order_id"]
    told = _ranked_deliveries(deliveries, partners).select(
        "order_id", *_per_order(others, lambda found: found.over(ids)), F.row_number().over(ids.orderBy("order_id")).alias("_nth")
    )
    return told.filter("_nth = 1").select(*deliveries.columns, "_same", "_rank")


def sound_deliveries(by_order: DataFrame) -> DataFrame:
    """The delivery of every order id whose rows all equal each other and break no rule of their own.

    ``by_order`` comes from ``deliveries_by_order``. Whether the order and the courier are accepted
    is left to the joins that attach them.
    """
    sound = F.col("_same") & ~any_null("raw_deliveries") & ~domain_broken("raw_deliveries")
    return by_order.filter(sound).drop("_same", "_rank")


def delivery_rejections(by_order: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order id with a rejected delivery: (table_name, row_key, rule).

    ``by_order`` comes from ``deliveries_by_order``, ``orders`` holds the ids of the accepted orders.
    Several distinct rows of an id are reported under the earliest rule that any of them breaks.
    """
    known = orders.groupBy("order_id").agg(F.lit(True).alias("_order_found"))
    return _named_rejections(by_order.select("order_id", "_same", "_rank").join(known, "order_id", "left"))


def _named_rejections(judged: DataFrame) -> DataFrame:
    """judged: order_id, _same and _rank of deliveries, and _order_found, null if the order isn't accepted."""
    missing = F.when(F.col("_order_found").isNull(), _rank(F.lit("reference")))
    repeated = F.when(~F.col("_same"), _rank(F.lit("duplicate_key")))
    first = F.least("_rank", missing, repeated)
    return judged.filter(first.isNotNull()).select(
        F.lit("raw_deliveries").alias("table_name"),
        F.col("order_id").alias("row_key"),
        F.element_at(F.array(*[F.lit(r) for r in RULES]), first).alias("rule"),
    )


def orders_with_deliveries(orders: DataFrame, by_order: DataFrame) -> DataFrame:
    """Judged orders beside the deliveries of the accepted ones, and everything without a counterpart.

    ``orders`` comes from ``judge_orders`` and may repeat rows exactly, ``by_order`` from
    ``sorted_deliveries_by_order``. The delivery's order id is ``_delivered_id``. Both sides are dealt
    and sorted by order id once, for the removal of repeats and for the join. Nearly all orders differ, so
    an aggregate would hold them all a second time beside that sort.
    """
    equal = Window.partitionBy("order_id", *[c for c in orders.columns if c != "order_id"]).orderBy("order_id")
    orders = orders.repartition("order_id").withColumn("_nth", F.row_number().over(equal)).filter("_nth = 1").drop("_nth")
    by_order = by_order.withColumnRenamed("order_id", "_delivered_id")
    return orders.join(by_order, (F.col("order_id") == F.col("_delivered_id")) & F.col(RULE_COL).isNull(), "full")


def delivered_orders(joined: DataFrame, details: list[str]) -> DataFrame:
    """From ``orders_with_deliveries``: accepted orders, with the columns ``details`` of their delivery if it is sound."""
    sound = F.col("_same") & F.col("_rank").isNull()
    accepted = joined.filter(F.col("order_id").isNotNull() & F.col(RULE_COL).isNull())
    # An order id with several accepted orders has its delivery beside each of them.
    return accepted.withColumns({c: F.when(sound, F.col(c)) for c in details}).drop("_same", "_rank", "_delivered_id")


def split_joined(joined: DataFrame, details: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From ``orders_with_deliveries``: judged orders, accepted orders with their sound delivery, rejected deliveries."""
    # An order without an id breaks a rule, so it has one or the other.
    is_order = F.col("order_id").isNotNull() | F.col(RULE_COL).isNotNull()
    orders = joined.filter(is_order).drop(*details, "_same", "_rank", "_delivered_id")
    marked = joined.filter(F.col("_same").isNotNull()).select(
        F.col("_delivered_id").alias("order_id"), "_same", "_rank", F.when(F.col("order_id").isNotNull(), True).alias("_order_found")
    )
    return orders, delivered_orders(joined, details), _named_rejections(marked).distinct()


def rejections(table: str, judged: DataFrame) -> DataFrame:
    """One row per rejected row of a table other than the deliveries: (table_name, row_key, rule)."""
    bad = judged.filter(F.col(RULE_COL).isNotNull())
    return bad.select(
        F.lit(table).alias("table_name"), F.col(key_column(table)).alias("row_key"), F.col(RULE_COL).alias("rule")
    )


# --------------------------------------------------------------------------------------------
# Whole-table checks on the rows as given
# --------------------------------------------------------------------------------------------


def check_not_null(raw: Raw) -> DataFrame:
    """NULL count of every required column, one row per column, zeros included."""
    parts = []
    for table, df in raw.tables().items():
        cols = required_columns(table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "nulls").select(
                F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_unique(raw: Raw) -> DataFrame:
    """Natural key values on more than one row: (table_name, key_value, occurrences)."""
    parts = []
    for table, df in raw.tables().items():
        key = key_column(table)
        parts.append(
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "occurrences")
        )
    return reduce(DataFrame.unionByName, parts)


def _orphans(raw: Raw, child: str, col: str, parent: str, pcol: str) -> DataFrame:
    """Child rows, as given, whose non-NULL ``col`` matches no parent row.

    Repeated parents change nothing in an anti join, so no task has to hold the distinct ones.
    """
    tables = raw.tables()
    parents = tables[parent].select(F.col(pcol).alias(col))
    return tables[child].filter(F.col(col).isNotNull()).join(parents, col, "left_anti")


def check_references(raw: Raw) -> DataFrame:
    """Distinct (table_name, column_name, row_key, missing_id) of unmatched foreign ids."""
    parts = []
    for child, col, parent, pcol in REFERENCES:
        parts.append(
            _orphans(raw, child, col, parent, pcol)
            .select(
                F.lit(child).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(key_column(child)).alias("row_key"),
                F.col(col).alias("missing_id"),
            )
            .distinct()
        )
    return reduce(DataFrame.unionByName, parts)


def check_domain(raw: Raw) -> DataFrame:
    """Distinct (table_name, row_key, column_name, bad_value) breaking a value rule.

    The value is rendered as text the way its type prints: strings unchanged, integers in
    plain digits, decimals with all their scale digits.
    """
    tables = raw.tables()
    parts = []
    for (table, col), broken in domain_rules().items():
        parts.append(
            tables[table]
            .filter(_broken(broken))
            .select(
                F.lit(table).alias("table_name"),
                F.col(key_column(table)).alias("row_key"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("bad_value"),
            )
            .distinct()
        )
    return reduce(DataFrame.unionByName, parts)


def integrity_report(raw: Raw) -> DataFrame:
    """Violation count of every declared constraint, one row per rule, zeros included.

    Each table is scanned once for its NULL, domain and calendar counts; keys and references
    add one aggregate or anti join each.
    """
    tables = raw.tables()
    parts = []
    rules = domain_rules()
    for table, df in tables.items():
        named = [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(table)]
        named += [(f"domain:{c}", _broken(p)) for (t, c), p in rules.items() if t == table]
        if table == "raw_orders":
            named.append(("calendar:order_ts", _broken(outside_calendar("order_ts"))))
        names = [n for n, _ in named]
        aggs = [F.count_if(cond).alias(n) for n, cond in named]
        counts = df.agg(*aggs)
        parts.append(
            counts.unpivot([], [F.col(f"`{n}`") for n in names], "rule", "violations").select(
                F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint")
            )
        )
        key = key_column(table)
        parts.append(
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit(f"unique:{key}").alias("rule"), "violations")
        )
    for child, col, parent, pcol in REFERENCES:
        parts.append(
            _orphans(raw, child, col, parent, pcol)
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(child).alias("table_name"), F.lit(f"reference:{col}").alias("rule"), "violations")
        )
    return reduce(DataFrame.unionByName, parts)
