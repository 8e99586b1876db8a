"""Approximate quantiles and retention shares on small groups computed by hand."""

from __future__ import annotations

import numpy as np
import pytest

from ordermart.functions.exact import div_round_half_up
from ordermart.operators.approx import approx_percentile_by
from pyspark.sql import functions as F


@pytest.mark.parametrize("n", [1, 2, 999, 1001])
def test_quantile_is_within_two_percent_for_any_group_size(spark, n):
    values = np.random.default_rng(n).gamma(4, 9, n).round(2).tolist()
    rows = spark.createDataFrame([("x", v) for v in values] + [("y", None)], "city string, minutes double")
    got = {r.city: (r.n, r.quantile) for r in approx_percentile_by(rows, ["city"], "minutes", 0.9).collect()}
    assert got["x"][0] == n and got["x"][1] == pytest.approx(np.quantile(values, 0.9), rel=0.02)
    assert got["y"] == (1, None)


def test_small_share_is_rounded_once(spark):
    # 5.00 of 100,000.01 is 0.00499... percent, which is 0.00 and not 0.01.
    share = div_round_half_up(F.lit(500) * 10_000, F.lit(10_000_001))
    assert spark.range(1).select(share.alias("x")).first().x == 0
