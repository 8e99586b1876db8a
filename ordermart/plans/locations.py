"""A star with one location per real city, where the standard star has one per spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import canonical_city, tidy_city
from ordermart.operators.keys import with_dense_key
from ordermart.plans import reports, warehouse
from ordermart.plans.star import build
from ordermart.session import written
from ordermart.sources.raw import Raw


def merged_cities(customers: DataFrame, restaurants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cities behind the spellings of accepted customers and restaurants.

    Returns the locations (location_key, city, spellings, customers) and the spellings (city,
    location_key). Spellings that differ in case, surrounding blanks or Unicode encoding are one
    city, named by the spelling that most rows carry without its blanks; the smallest wins a tie.
    """
    used = customers.select("city", F.lit(1).alias("customer")).unionByName(restaurants.select("city", F.lit(0).alias("customer")))
    used = used.groupBy("city").agg(F.count("*").alias("rows"), F.sum("customer").alias("customers"))
    # One row per spelling from here on.
    used = written(used.select("*", canonical_city("city").alias("canonical"), tidy_city("city").alias("name")), "spellings")
    names = used.groupBy("canonical", "name").agg(F.sum("rows").alias("rows"), F.count("*").alias("spellings"), F.sum("customers").alias("customers"))
    cities = names.groupBy("canonical").agg(
        F.min(F.struct((-F.col("rows")).alias("fewer"), "name"))["name"].alias("city"),
        F.sum("spellings").alias("spellings"),
        F.sum("customers").alias("customers"),
    )
    cities = written(with_dense_key(cities, "city", "location_key"), "cities")
    spellings = used.select("city", "canonical").join(cities.select("canonical", "location_key"), "canonical")
    return cities.select("location_key", "city", "spellings", "customers"), spellings.select("city", "location_key")


def conform_locations(raw: Raw, root: str) -> DataFrame:
    """Publish a star under ``root`` whose orders point to merged cities, and report on each city.

    ``root`` is a warehouse of its own, so the standard star stays as it is. All reports run on the
    published version as on any other. The version also holds the table location_spelling, which
    tells the location of each spelling. Returns city, spellings, customers, delivered_orders and
    net_order_value_inr; a city without delivered orders has 0 and NULL.
    """
    wh = warehouse.Warehouse(raw.raw_orders.sparkSession, root)
    accepted = build(raw).accepted
    cities, spellings = merged_cities(accepted.raw_customers, accepted.raw_restaurants)
    # The name doesn't end like that of a standard refresh, which therefore never resumes this one.
    version = wh.new_version(f"{warehouse.input_mark(raw)}-cities")
    wh.write_tables(version, {"dim_location": cities, "location_spelling": spellings})
    by_spelling = wh.spark.read.schema(spellings.schema).parquet(wh.table_path(version, "location_spelling"))
    warehouse.publish(wh, raw, version, skip={"dim_location"}, given={"dim_location": by_spelling})
    star = wh.read(version)
    sales = reports.city_sales(star)
    found = star.dim_location.join(sales, "city", "left").na.fill(0, ["delivered_orders"])
    return found.select("city", "spellings", "customers", "delivered_orders", "net_order_value_inr")
