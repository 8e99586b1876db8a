"""Runnable queries: each takes a Spark session and a folder of raw exports and returns a result.

These are the entry points a scheduler calls. Each reads the five raw tables
``<path>/<table>.parquet``, builds what it needs (quarantine, star) lazily and returns the
result DataFrame. Jobs that must write (ingest, quarantine, refresh, reports, merge) write
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import quality
from ordermart.plans import analyses, capacity, locations, reconciliation, repair, reports, warehouse
from ordermart.plans.star import Build, Star, build
from ordermart.session import scratch_path, written
from ordermart.sources.raw import read_raw


def _build(spark: SparkSession, path: str) -> Build:
    return build(read_raw(spark, path))


def _star(spark: SparkSession, path: str) -> Star:
    return _build(spark, path).star


# -- warehouse build --------------------------------------------------------------------------


def dim_customer_build(spark: SparkSession, path: str) -> DataFrame:
    return _star(spark, path).dim_customer


def dim_restaurant_build(spark: SparkSession, path: str) -> DataFrame:
    return _star(spark, path).dim_restaurant


def dim_delivery_partner_build(spark: SparkSession, path: str) -> DataFrame:
    return _star(spark, path).dim_delivery_partner


def dim_location_build(spark: SparkSession, path: str) -> DataFrame:
    return _star(spark, path).dim_location


def dim_order_status_build(spark: SparkSession, path: str) -> DataFrame:
    return _star(spark, path).dim_order_status


def fact_order_build(spark: SparkSession, path: str) -> DataFrame:
    return _star(spark, path).fact_order


def order_financials(spark: SparkSession, path: str) -> DataFrame:
    return _star(spark, path).fact_order.select("order_id", "net_order_value_inr", "commission_inr")


def delivery_sla(spark: SparkSession, path: str) -> DataFrame:
    return (
        _star(spark, path)
        .fact_order.filter("delivery_minutes IS NOT NULL")
        .select("order_id", "delivery_minutes", "promised_minutes", "delivery_variance_minutes", "is_on_time")
    )


# -- checks -----------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_not_null(read_raw(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_unique(read_raw(spark, path))


def check_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_references(read_raw(spark, path))


def check_domain(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_domain(read_raw(spark, path))


def integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.integrity_report(read_raw(spark, path))


# -- writing jobs -----------------------------------------------------------------------------


def raw_ingest(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.raw_ingest(spark, path, scratch_path(spark, "raw"))


def raw_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.raw_quarantine(read_raw(spark, path), scratch_path(spark, "quarantine"))


def warehouse_full_refresh(spark: SparkSession, path: str) -> DataFrame:
    return warehouse.full_refresh(read_raw(spark, path), scratch_path(spark, "warehouse"))


def quarantine_repair(spark: SparkSession, path: str) -> DataFrame:
    """Judge the exports, bring repairable rows back and publish the star of all accepted rows."""
    raw, judged = read_raw(spark, path), scratch_path(spark, "quarantine")
    warehouse.raw_quarantine(raw, judged)
    recovered = repair.repair_quarantine(raw, judged, scratch_path(spark, "repair"))
    warehouse.full_refresh(warehouse.read_accepted(spark, judged), scratch_path(spark, "warehouse"))
    return recovered


def warehouse_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Publish the star, then balance its fact and quarantine against the exports."""
    raw, root = read_raw(spark, path), scratch_path(spark, "warehouse")
    warehouse.full_refresh(raw, root)
    return reconciliation.reconcile(raw, root)


def location_conform(spark: SparkSession, path: str) -> DataFrame:
    """Publish a star with one location per real city and report the sales of each."""
    return locations.conform_locations(read_raw(spark, path), scratch_path(spark, "cities"))


def reports_refresh(spark: SparkSession, path: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    warehouse.full_refresh(read_raw(spark, path), root)
    return warehouse.reports_refresh(spark, root, scratch_path(spark, "reports"))


# -- the ten standard reports -----------------------------------------------------------------


def status_coverage(spark: SparkSession, path: str) -> DataFrame:
    return reports.status_coverage(_star(spark, path))


def entity_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.entity_counts(_star(spark, path))


def city_sales(spark: SparkSession, path: str) -> DataFrame:
    return reports.city_sales(_star(spark, path))


def restaurant_cancellations(spark: SparkSession, path: str) -> DataFrame:
    return reports.restaurant_cancellations(_star(spark, path))


def monthly_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_kpis(_star(spark, path))


def city_delivery_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.city_delivery_performance(_star(spark, path))


def restaurant_performance(spark: SparkSession, path: str) -> DataFrame:
    return reports.restaurant_performance(_star(spark, path))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return reports.cohort_retention(_star(spark, path))


def partner_ranking(spark: SparkSession, path: str) -> DataFrame:
    return reports.partner_ranking(_star(spark, path))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_lifetime_value(_star(spark, path))


# -- further analyses -------------------------------------------------------------------------


def monthly_city_kpis(spark: SparkSession, path: str) -> DataFrame:
    return analyses.monthly_city_kpis(_star(spark, path))


def kpi_rollup_month_city(spark: SparkSession, path: str) -> DataFrame:
    return analyses.kpi_rollup_month_city(_star(spark, path))


def restaurant_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return analyses.restaurant_monthly_trend(_star(spark, path))


def cumulative_monthly_gmv(spark: SparkSession, path: str) -> DataFrame:
    return analyses.cumulative_monthly_gmv(_star(spark, path))


def weekday_hour_demand(spark: SparkSession, path: str) -> DataFrame:
    return analyses.weekday_hour_demand(_star(spark, path))


def weekend_vs_weekday_kpis(spark: SparkSession, path: str) -> DataFrame:
    return analyses.weekend_vs_weekday_kpis(_star(spark, path))


def cuisine_performance(spark: SparkSession, path: str) -> DataFrame:
    return analyses.cuisine_performance(_star(spark, path))


def vehicle_delivery_performance(spark: SparkSession, path: str) -> DataFrame:
    return analyses.vehicle_delivery_performance(_star(spark, path))


def delivery_stage_durations(spark: SparkSession, path: str) -> DataFrame:
    return analyses.delivery_stage_durations(_build(spark, path))


def restaurant_delivery_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return analyses.restaurant_delivery_percentiles(_star(spark, path))


def restaurant_cancellation_rate(spark: SparkSession, path: str) -> DataFrame:
    return analyses.restaurant_cancellation_rate(_star(spark, path))


def cross_city_orders(spark: SparkSession, path: str) -> DataFrame:
    return analyses.cross_city_orders(_build(spark, path))


def namesake_groups(spark: SparkSession, path: str) -> DataFrame:
    return analyses.namesake_groups(_star(spark, path))


def dormant_customers(spark: SparkSession, path: str) -> DataFrame:
    return analyses.dormant_customers(_star(spark, path))


def signup_conversion(spark: SparkSession, path: str) -> DataFrame:
    return analyses.signup_conversion(_star(spark, path))


def customer_rfm(spark: SparkSession, path: str) -> DataFrame:
    return analyses.customer_rfm(_star(spark, path))


def cohort_revenue_retention(spark: SparkSession, path: str) -> DataFrame:
    return analyses.cohort_revenue_retention(_star(spark, path))


def repeat_purchase_rate(spark: SparkSession, path: str) -> DataFrame:
    return analyses.repeat_purchase_rate(_star(spark, path))


def top_restaurants_per_city(spark: SparkSession, path: str) -> DataFrame:
    return analyses.top_restaurants_per_city(_star(spark, path))


def partner_utilization(spark: SparkSession, path: str) -> DataFrame:
    return analyses.partner_utilization(_star(spark, path))


def late_delivery_hotspots(spark: SparkSession, path: str) -> DataFrame:
    return analyses.late_delivery_hotspots(_star(spark, path))


def rating_distribution(spark: SparkSession, path: str) -> DataFrame:
    return analyses.rating_distribution(_star(spark, path))


def discount_impact(spark: SparkSession, path: str) -> DataFrame:
    return analyses.discount_impact(_star(spark, path))


def commission_statement(spark: SparkSession, path: str) -> DataFrame:
    """Written by month under the shared folder, and read back."""
    statement, out = analyses.commission_statement(_star(spark, path)), scratch_path(spark, "commission-statement")
    statement.write.partitionBy("month_start").parquet(out)
    return spark.read.schema(statement.schema).parquet(out).select(*statement.columns).orderBy("restaurant_id", "month_start")


def rolling_7day_city_orders(spark: SparkSession, path: str) -> DataFrame:
    return analyses.rolling_7day_city_orders(_star(spark, path))


def courier_out_of_city_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return analyses.courier_out_of_city_deliveries(_build(spark, path))


def late_arrival_profile(spark: SparkSession, path: str) -> DataFrame:
    return analyses.late_arrival_profile(read_raw(spark, path))


def city_spelling_variants(spark: SparkSession, path: str) -> DataFrame:
    return analyses.city_spelling_variants(read_raw(spark, path))


def delivery_coverage_gaps(spark: SparkSession, path: str) -> DataFrame:
    return analyses.delivery_coverage_gaps(_star(spark, path))


# -- approximate and sampled ------------------------------------------------------------------


def peak_deliveries_in_progress(spark: SparkSession, path: str) -> DataFrame:
    return capacity.peak_deliveries_in_progress(_build(spark, path))


def delivery_promise_plan(spark: SparkSession, path: str) -> DataFrame:
    return capacity.delivery_promise_plan(_build(spark, path))


def net_value_bridge(spark: SparkSession, path: str) -> DataFrame:
    return capacity.net_value_bridge(_star(spark, path))


def approx_city_delivery_p90(spark: SparkSession, path: str) -> DataFrame:
    return analyses.approx_city_delivery_p90(_star(spark, path))


def approx_monthly_distinct_customers(spark: SparkSession, path: str) -> DataFrame:
    return analyses.approx_monthly_distinct_customers(_star(spark, path))


def approx_top_restaurants(spark: SparkSession, path: str) -> DataFrame:
    return analyses.approx_top_restaurants(_star(spark, path))


def stratified_order_sample(spark: SparkSession, path: str) -> DataFrame:
    return analyses.stratified_order_sample(_star(spark, path))


# -- segmentation and learned models -----------------------------------------------------------


def customer_segments_kmeans(spark: SparkSession, path: str) -> DataFrame:
    from ordermart.operators.segments import kmeans_segments

    return kmeans_segments(analyses.customer_rfm(_star(spark, path)))


def customer_segments_summary(spark: SparkSession, path: str) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each customer segment."""
    from ordermart.operators.segments import kmeans_segments, segment_summary

    rfm = written(analyses.customer_rfm(_star(spark, path)), "rfm")
    return segment_summary(rfm, kmeans_segments(rfm))


def city_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Daily orders per customer city expected in June 2025, from the orders before it."""
    from ordermart.operators import forecast

    orders = reports.facts(_star(spark, path), city=True)
    return forecast.city_demand_forecast(orders, dt.date(2025, 6, 1), 30)


# -- streaming --------------------------------------------------------------------------------


def export_glob(path: str, table: str) -> str:
    """A file-stream source path for one export; file streams list folders or globs."""
    return f"{path.rstrip('/')}/{table}*.parquet"


STREAM_FACT_COLUMNS = [
    "order_id",
    "order_date_key",
    "order_ts",
    "net_order_value_inr",
    "commission_inr",
    "delivery_minutes",
    "delivery_variance_minutes",
    "is_on_time",
    "customer_rating",
]
