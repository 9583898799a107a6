"""Approximate and sampled answers stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripflow.operators import approximate
from tripflow.plans import reports
from tripflow.plans.context import enriched


@pytest.fixture(scope="module")
def e(spark, medium_dir):
    return enriched(spark, medium_dir).cache()


def test_distinct_routes_within_five_percent(e):
    est = {r["Month"]: r["distinct_routes"] for r in approximate.distinct_routes_per_month(e).collect()}
    m = F.month("date")
    exact = {r["Month"]: r["n"] for r in e.where(m.between(1, 5)).groupBy(m.alias("Month"))
             .agg(F.count_distinct("pickup_location", "dropoff_location").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_wait_quantiles_within_rank_error(e):
    est = {r["Pickup_Borough"]: r for r in approximate.wait_quantiles_by_borough(e).collect()}
    waits = {}
    for r in e.where(F.col("request_to_pickup").isNotNull()).select("Pickup_Borough", "request_to_pickup").collect():
        waits.setdefault(r[0], []).append(r[1])
    assert est.keys() == waits.keys()
    for b, vals in waits.items():
        for q, col in ((0.5, "wait_p50"), (0.9, "wait_p90"), (0.99, "wait_p99")):
            lo, hi = _exact_quantile(vals, max(q - 0.01, 0)), _exact_quantile(vals, min(q + 0.01, 1))
            assert lo <= est[b][col] <= hi


def test_median_pay_within_rank_error(e):
    est = {r["time_of_day"]: r["median_pay"] for r in approximate.median_pay_by_period(e).collect()}
    assert set(est) == {"morning", "afternoon", "evening", "night"}
    pays = {}
    for r in e.where(F.col("driver_total_pay").isNotNull()).select("time_of_day", "driver_total_pay").collect():
        pays.setdefault(r[0], []).append(r[1])
    for p, v in est.items():
        assert _exact_quantile(pays[p], 0.49) <= v <= _exact_quantile(pays[p], 0.51)


def test_heavy_routes_are_exact_above_the_share(e):
    n = e.count()
    exact = {(r[0], r[1]): r[2] for r in reports.zone_route_counts(e).collect()}
    for share in (0.01, 0.001):
        got = {(r[0], r[1]): r[2] for r in approximate.heavy_routes(e, share).collect()}
        assert got == {k: v for k, v in exact.items() if v >= share * n}


def test_sampled_counts_within_bound(e):
    exact = {(r[0], r[1]): r[2] for r in reports.monthly_trip_counts(e).collect()}
    got = {(r[0], r[1]): r[2] for r in approximate.sampled_monthly_counts(e).collect()}
    assert set(got) <= set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= 50 * math.sqrt(exact[k]) + 100
