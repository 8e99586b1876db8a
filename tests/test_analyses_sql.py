"""Exact analyses against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import assert_same, duck
from ordermart.operators import quality
from ordermart.plans import analyses
from ordermart.plans import reference_sql as ref
from ordermart.plans.star import build
from ordermart.sources.raw import read_raw


def _star(fn):
    return lambda b, raw: fn(b.star)


def _build(fn):
    return lambda b, raw: fn(b)


def _raw(fn):
    return lambda b, raw: fn(raw)


CASES = {
    "monthly_city_kpis": (_star(analyses.monthly_city_kpis), ref.MONTHLY_CITY_KPIS_SQL),
    "kpi_rollup_month_city": (_star(analyses.kpi_rollup_month_city), ref.KPI_ROLLUP_MONTH_CITY_SQL),
    "restaurant_monthly_trend": (_star(analyses.restaurant_monthly_trend), ref.RESTAURANT_MONTHLY_TREND_SQL),
    "cumulative_monthly_gmv": (_star(analyses.cumulative_monthly_gmv), ref.CUMULATIVE_MONTHLY_GMV_SQL),
    "weekday_hour_demand": (_star(analyses.weekday_hour_demand), ref.WEEKDAY_HOUR_DEMAND_SQL),
    "weekend_vs_weekday_kpis": (_star(analyses.weekend_vs_weekday_kpis), ref.WEEKEND_VS_WEEKDAY_KPIS_SQL),
    "cuisine_performance": (_star(analyses.cuisine_performance), ref.CUISINE_PERFORMANCE_SQL),
    "vehicle_delivery_performance": (
        _star(analyses.vehicle_delivery_performance), ref.VEHICLE_DELIVERY_PERFORMANCE_SQL),
    "delivery_stage_durations": (_build(analyses.delivery_stage_durations), ref.DELIVERY_STAGE_DURATIONS_SQL),
    "restaurant_delivery_percentiles": (
        _star(analyses.restaurant_delivery_percentiles), ref.RESTAURANT_DELIVERY_PERCENTILES_SQL),
    "restaurant_cancellation_rate": (
        _star(analyses.restaurant_cancellation_rate), ref.RESTAURANT_CANCELLATION_RATE_SQL),
    "cross_city_orders": (_build(analyses.cross_city_orders), ref.CROSS_CITY_ORDERS_SQL),
    "namesake_groups": (_star(analyses.namesake_groups), ref.NAMESAKE_GROUPS_SQL),
    "dormant_customers": (_star(analyses.dormant_customers), ref.DORMANT_CUSTOMERS_SQL),
    "signup_conversion": (_star(analyses.signup_conversion), ref.SIGNUP_CONVERSION_SQL),
    "customer_rfm": (_star(analyses.customer_rfm), ref.CUSTOMER_RFM_SQL),
    "cohort_revenue_retention": (_star(analyses.cohort_revenue_retention), ref.COHORT_REVENUE_RETENTION_SQL),
    "repeat_purchase_rate": (_star(analyses.repeat_purchase_rate), ref.REPEAT_PURCHASE_RATE_SQL),
    "top_restaurants_per_city": (_star(analyses.top_restaurants_per_city), ref.TOP_RESTAURANTS_PER_CITY_SQL),
    "partner_utilization": (_star(analyses.partner_utilization), ref.PARTNER_UTILIZATION_SQL),
    "late_delivery_hotspots": (_star(analyses.late_delivery_hotspots), ref.LATE_DELIVERY_HOTSPOTS_SQL),
    "rating_distribution": (_star(analyses.rating_distribution), ref.RATING_DISTRIBUTION_SQL),
    "discount_impact": (_star(analyses.discount_impact), ref.DISCOUNT_IMPACT_SQL),
    "commission_statement": (_star(analyses.commission_statement), ref.COMMISSION_STATEMENT_SQL),
    "rolling_7day_city_orders": (_star(analyses.rolling_7day_city_orders), ref.ROLLING_7DAY_CITY_ORDERS_SQL),
    "courier_out_of_city_deliveries": (
        _build(analyses.courier_out_of_city_deliveries), ref.COURIER_OUT_OF_CITY_DELIVERIES_SQL),
    "delivery_coverage_gaps": (_star(analyses.delivery_coverage_gaps), ref.DELIVERY_COVERAGE_GAPS_SQL),
    "late_arrival_profile": (_raw(analyses.late_arrival_profile), ref.LATE_ARRIVAL_PROFILE_SQL),
    "city_spelling_variants": (_raw(analyses.city_spelling_variants), ref.CITY_SPELLING_VARIANTS_SQL),
    "order_financials": (
        lambda b, raw: b.star.fact_order.select("order_id", "net_order_value_inr", "commission_inr"),
        ref.ORDER_FINANCIALS_SQL),
    "delivery_sla": (
        lambda b, raw: b.star.fact_order.filter("delivery_minutes IS NOT NULL").select(
            "order_id", "delivery_minutes", "promised_minutes", "delivery_variance_minutes", "is_on_time"),
        ref.DELIVERY_SLA_SQL),
    "check_not_null": (_raw(quality.check_not_null), ref.CHECK_NOT_NULL_SQL),
    "check_unique": (_raw(quality.check_unique), ref.CHECK_UNIQUE_SQL),
    "check_references": (_raw(quality.check_references), ref.CHECK_REFERENCES_SQL),
    "check_domain": (_raw(quality.check_domain), ref.CHECK_DOMAIN_SQL),
    "integrity_report": (_raw(quality.integrity_report), ref.INTEGRITY_REPORT_SQL),
    "raw_quarantine": (lambda b, raw: b.quarantine, ref.RAW_QUARANTINE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    path = data_dir(request.param)
    raw = read_raw(spark, path)
    return build(raw), raw, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_analysis_matches_reference(tables, name):
    b, raw, con = tables
    fn, sql = CASES[name]
    assert_same(fn(b, raw), con, sql)
