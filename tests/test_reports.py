"""The ten standard reports against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import assert_same, duck
from ordermart.plans import reference_sql as ref
from ordermart.plans import reports
from ordermart.plans.star import build
from ordermart.sources.raw import read_raw

CASES = {
    "status_coverage": ref.STATUS_COVERAGE_SQL,
    "entity_counts": ref.ENTITY_COUNTS_SQL,
    "city_sales": ref.CITY_SALES_SQL,
    "restaurant_cancellations": ref.RESTAURANT_CANCELLATIONS_SQL,
    "monthly_kpis": ref.MONTHLY_KPIS_SQL,
    "city_delivery_performance": ref.CITY_DELIVERY_PERFORMANCE_SQL,
    "restaurant_performance": ref.RESTAURANT_PERFORMANCE_SQL,
    "cohort_retention": ref.COHORT_RETENTION_SQL,
    "partner_ranking": ref.PARTNER_RANKING_SQL,
    "customer_lifetime_value": ref.CUSTOMER_LIFETIME_VALUE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    path = data_dir(request.param)
    return build(read_raw(spark, path)).star, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(tables, name):
    star, con = tables
    assert_same(reports.STANDARD_REPORTS[name](star), con, CASES[name])
