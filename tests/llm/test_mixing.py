"""Mixing under overlapping constraints against a dense solver."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ordermart.llm import mixing


def dense_rates(rows, targets, most, give):
    """Rates of (source, side, size, prior) rows, by Newton steps with one full matrix."""
    sources, sides = (sorted({r[i] for r in rows}, key=str) for i in (0, 1))
    marks = np.array([[r[0] == s for s in sources] + [r[1] == s for s in sides] for r in rows], dtype=float)
    size, prior = (np.array([r[i] for r in rows], dtype=float) for i in (2, 3))
    goal = np.array([targets[s] for s in sources])
    shares = (size @ marks)[len(sources):] / size.sum() * goal.sum()
    slack = np.concatenate([np.zeros(len(sources)), give * shares])
    goal, tilt = np.concatenate([goal, shares]), np.zeros(len(sources) + len(sides))
    for _ in range(5000):
        rate = np.minimum(most, prior * np.exp(marks @ tilt))
        gradient = (size * rate) @ marks - goal + slack * tilt
        if abs(gradient).max() < 1e-6 * goal.sum():
            return rate
        free = marks * (size * rate * (rate < most))[:, None]
        step = np.linalg.lstsq(marks.T @ free + np.diag(slack + 1e-9), gradient, rcond=None)[0]
        tilt -= step * min(1.0, 0.2 / max(abs(step).max(), 1e-12))
    raise AssertionError("the dense solver has not converged")


@pytest.mark.parametrize("priors", [[1.0], [0.2, 1.0, 3.0]])
def test_rates_equal_those_of_a_dense_solver(spark, priors):
    draw = random.Random(5)
    odds = {"a": [8, 1, 1], "b": [1, 6, 3], None: [1, 1, 1]}
    rows = [(s, draw.choices(["en", "de", None], odds[s])[0], draw.randint(1, 500), draw.choice(priors)) for s in odds for _ in range(200)]
    totals = {s: sum(r[2] for r in rows if r[0] == s) for s in odds}
    targets = {"a": 0.6 * totals["a"], "b": 1.5 * totals["b"], None: 1.1 * totals[None]}
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, lang string, size long, prior double")
    rated, _ = mixing.balanced(docs, targets, steady="lang")
    got = {r.doc_id: r.rate for r in rated.select("doc_id", "rate").collect()}
    want = dense_rates(rows, targets, 2, 0.25)
    assert max(abs(got[i] - rate) for i, rate in enumerate(want)) < 1e-4
    assert len({round(rate, 6) for rate in want}) >= 9


def test_sources_beyond_reach_are_taken_whole_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(1, "a", "en", 10), (2, "a", "de", 30), (3, "b", "en", 5), (4, "c", None, 7)], "doc_id long, source string, lang string, size long")
    got = mixing.mix(docs, {"a": 500.0, "b": 0.0}, steady="lang").collect()
    assert {r.doc_id: r.copies for r in got} == {1: 2, 2: 2, 3: 0}
    assert mixing.mix(docs.limit(0), {"a": 5.0}, steady="lang").count() == 0
