"""Bring a published star up to date from the differences between two raw snapshots.

A changed raw row can alter an order's fact row directly (the order, its delivery) or through a
reference (its customer, restaurant or courier). Those orders are found first. Only they are judged
again, against dimensions in which known entities keep their keys, and compared with their
published rows. Months in which no fact row changed keep their files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators import dimensions as dims
from ordermart.operators.keys import with_dense_key
from ordermart.operators.quality import REFERENCES, RULE_COL, judge_master
from ordermart.plans.star import FACT_COLUMNS, build
from ordermart.plans.warehouse import MONTH_COL, Warehouse
from ordermart.session import written
from ordermart.sources.raw import Raw, key_column

FEED_COLUMNS = ["order_id", "change", "city", "net_order_value_inr", "delivery_minutes"]


def changed_keys(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Natural keys with a row that only one of the two snapshots holds; repeats change nothing.

    Rows are dealt by key before they are compared: a task that reads one snapshot has nothing to collapse.
    Only the key and a 64-bit hash of the row are moved. Rows of one key alone are compared by it, and those that
    differ in one number or time never share it. A hash passes over nulls, so it also takes which columns are null.
    """
    key = key_column(table)
    row = F.xxhash64(*old.columns, *[F.col(c).isNull() for c in old.columns]).alias("_row")
    sides = [df.select(key, row, F.lit(side).alias("_side")) for side, df in ((1, old), (2, new))]
    rows = sides[0].unionByName(sides[1]).repartition(key).groupBy(key, "_row").agg(F.bit_or("_side").alias("_sides"))
    return rows.filter("_sides < 3").select(key).distinct()


def affected_orders(old: Raw, new: Raw) -> DataFrame:
    """Distinct ids of the orders that a changed row reaches.

    An order that is the same in both snapshots is reached through the new one's references; any
    other is itself a changed row.
    """
    before, now = old.tables(), new.tables()
    changed = {table: changed_keys(table, before[table], now[table]) for table in now}
    reached = [changed["raw_orders"], changed["raw_deliveries"]]
    for child, column, parent, _ in REFERENCES:
        if parent != "raw_orders":
            reached.append(now[child].join(changed[parent], column, "left_semi").select("order_id"))
    return reduce(DataFrame.union, reached).distinct()


def extend_keys(old_dim: DataFrame, rows: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """Keep the surrogate key of every entity already in ``old_dim``; number new ones after it.

    Entities that are no longer accepted drop out, and their keys are not used again.
    """
    known = old_dim.select(natural_key, key_name)
    top = old_dim.agg(F.coalesce(F.max(key_name), F.lit(0)).alias("_top"))
    added = with_dense_key(rows.join(known, natural_key, "left_anti"), natural_key, "_k").join(F.broadcast(top))
    added = added.withColumn(key_name, F.col("_k") + F.col("_top"))
    return rows.join(known, natural_key).select(key_name, *rows.columns).unionByName(added.select(key_name, *rows.columns))


def _dimensions(new: Raw, old_star) -> dict[str, DataFrame]:
    """The dimensions of the new snapshot, with the old keys of known entities."""
    masters = {t: judge_master(t, new.tables()[t].distinct()).filter(F.col(RULE_COL).isNull()) for t in ("raw_customers", "raw_restaurants", "raw_delivery_partners")}
    customers, restaurants, partners = masters.values()
    keys = {
        "dim_customer": ("customer_id", "customer_key", customers),
        "dim_restaurant": ("restaurant_id", "restaurant_key", restaurants),
        "dim_delivery_partner": ("partner_id", "delivery_partner_key", partners),
        "dim_location": ("city", "location_key", customers.select("city").union(restaurants.select("city")).distinct()),
    }
    out = {"dim_date": old_star.dim_date}
    for table, (natural, key, rows) in keys.items():
        old_dim = getattr(old_star, table)
        out[table] = extend_keys(old_dim, rows.select(*(c for c in old_dim.columns if c != key)), natural, key)
    return out


def apply_changes(old: Raw, new: Raw, root: str) -> DataFrame:
    """Publish the star of the raw rows ``new`` from the published star of ``old``.

    The new version's fact holds the rows that a full rebuild gives. Returns the orders whose fact
    rows changed: order_id, change (insert, update or delete), and the customer's city,
    net_order_value_inr and delivery_minutes from the new row, for delete from the old one.
    """
    spark = new.raw_orders.sparkSession
    wh = Warehouse(spark, root)
    published = wh.latest()
    before, version = wh.read(published), wh.new_version("changes")
    wh.write_tables(version, _dimensions(new, before))
    given = {t: spark.read.parquet(wh.table_path(version, t)) for t in before.tables() if t not in ("fact_order", "dim_order_status")}

    ids = written(affected_orders(old, new), "affected")
    again = Raw(**new.tables() | {t: new.tables()[t].join(ids, "order_id", "left_semi") for t in ("raw_orders", "raw_deliveries")})
    given["dim_order_status"] = dims.all_statuses(spark)
    judged = build(again, given, save=lambda rows: written(rows, "judged"))
    fresh = judged.star.fact_order
    earlier = wh.quarantine(published).filter(F.col("table_name").isin("raw_orders", "raw_deliveries"))
    earlier = earlier.join(ids.withColumnRenamed("order_id", "row_key"), "row_key", "left_anti")
    wh.write_table(version, "quarantine", judged.quarantine.unionByName(earlier))

    columns = [c for c, _ in FACT_COLUMNS]
    both = (
        before.fact_order.join(ids, "order_id", "left_semi").select("order_id", F.struct(*columns).alias("old"))
        .join(fresh.select("order_id", F.struct(*columns).alias("new")), "order_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changes = written(both.withColumn("change", kind), "changes")

    month = F.date_format(F.to_date("order_ts"), "yyyy-MM")
    touched = changes.select(F.explode(F.array("old.order_ts", "new.order_ts")).alias("order_ts")).select(month.alias("m"))
    months = {r.m for r in touched.filter("m IS NOT NULL").distinct().collect()}
    folders = {p.rsplit(f"{MONTH_COL}=", 1)[1]: p for p in wh.manifest(published)["fact_order"]}
    kept = before.fact_order.filter(month.isin(*months)) if months else before.fact_order.limit(0)
    kept = kept.join(changes.select("order_id"), "order_id", "left_anti").select(*columns)
    added = changes.filter("new IS NOT NULL").select("new.*")
    wh.write_table(version, "fact_order", kept.unionByName(added))
    folders = {m: p for m, p in folders.items() if m not in months}
    folders |= {m: f"{wh.table_path(version, 'fact_order')}/{MONTH_COL}={m}" for m in wh.fact_months(version)}

    paths = [folders[m] for m in sorted(folders)]
    present = spark.read.parquet(*paths).select("order_status_key").distinct() if paths else fresh.select("order_status_key").limit(0)
    wh.write_table(version, "dim_order_status", given["dim_order_status"].join(F.broadcast(present), "order_status_key", "left_semi"))
    wh.commit(version, paths)

    row = F.coalesce("new", "old")
    places = {side: star.dim_location.select(F.col("location_key").alias(side), F.col("city").alias(f"{side}_city")) for side, star in (("_new", wh.read(version)), ("_old", before))}
    feed = changes.select("order_id", "change", row.alias("row"), F.col("new.location_key").alias("_new"), F.col("old.location_key").alias("_old"))
    feed = feed.join(places["_new"], "_new", "left").join(places["_old"], "_old", "left")
    return feed.select("order_id", "change", F.coalesce("_new_city", "_old_city").alias("city"), "row.net_order_value_inr", "row.delivery_minutes")
