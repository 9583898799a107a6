"""Held-out quality of the learned models and the shape of the forecast."""

from __future__ import annotations

import datetime as dt

import pytest

from tripflow.operators import anomalies, models
from tripflow.plans.context import enriched


@pytest.fixture(scope="module")
def e(spark, medium_dir):
    return enriched(spark, medium_dir).cache()


def test_wait_model_beats_the_mean(e):
    r = models.wait_time_model(e).first()
    assert r["train_rows"] > 0 and r["test_rows"] > 0
    assert r["rmse_model"] < r["rmse_baseline"]


def test_pay_model_explains_half_the_pay(e):
    r = models.pay_model(e).first()
    assert r["r2"] >= 0.5


def test_forecast_covers_the_horizon(e):
    f = models.daily_volume_forecast(e, horizon_days=14).collect()
    assert {r["business"] for r in f} == {"Uber", "Lyft"}
    assert len(f) == 28
    last_delivered = e.agg({"date": "max"}).first()[0]
    assert min(r["date"] for r in f) == last_delivered + dt.timedelta(days=1)
    assert all(r["lower_trip_count"] <= r["forecast_trip_count"] <= r["upper_trip_count"] for r in f)


def test_trip_scores_cover_every_trip(e):
    s = anomalies.trip_scores(e)
    assert s.count() == e.count()
    assert "anomaly_score" in s.columns


def _lower_median(values):
    s = sorted(values)
    return s[(len(s) + 1) // 2 - 1]


def test_trip_scores_match_a_brute_force_robust_z(spark):
    # Made-up trips: an even-sized group, a group whose lengths are all equal
    # (no spread, so no length score), nulls, and a lone trip.
    rows = [("Queens", "night", 1.0, 10.0, 5.0, 1.0), ("Queens", "night", 2.0, 20.0, 6.0, 1.5),
            ("Queens", "night", 4.0, None, 7.0, 2.0), ("Queens", "night", 40.0, 30.0, 90.0, -3.0),
            ("Bronx", "morning", 3.0, 5.0, 5.0, 1.0), ("Bronx", "morning", 3.0, 6.0, 8.0, 1.0),
            ("Bronx", "morning", 3.0, 50.0, None, 1.0), (None, "evening", 2.0, 2.0, 2.0, 2.0)]
    measures = ["trip_length", "request_to_pickup", "driver_total_pay", "rideshare_profit"]
    df = spark.createDataFrame(rows, ["Pickup_Borough", "time_of_day", *measures])
    got = {tuple(r[:6]): r for r in anomalies.trip_scores(df).collect()}

    def group_median(row, i):
        return _lower_median([r[i] for r in rows if r[:2] == row[:2] and r[i] is not None])

    # Groups without spread are measured by the deviations of all trips from their groups' medians.
    every = {i: _lower_median([abs(r[i] - group_median(r, i)) for r in rows if r[i] is not None]) for i in range(2, 6)}
    for row in rows:
        group = [r for r in rows if r[:2] == row[:2]]
        scores = []
        for i, m in enumerate(measures, start=2):
            vals = [r[i] for r in group if r[i] is not None]
            x = row[i]
            expected = None
            if vals and x is not None:
                med = _lower_median(vals)
                mad = _lower_median([abs(v - med) for v in vals])
                expected = abs(x - med) / (1.4826 * (mad or every[i])) if mad or every[i] else None
            if expected is None:
                assert got[row][f"{m}_score"] is None
            else:
                assert got[row][f"{m}_score"] == pytest.approx(expected)
                scores.append(expected)
        assert got[row]["anomaly_score"] == (pytest.approx(max(scores)) if scores else None)


def test_forecast_matches_a_brute_force_fit(spark):
    import numpy as np

    first, last, horizon = dt.date(2023, 1, 1), dt.date(2023, 1, 31), 10
    rng = np.random.default_rng(3)
    # Made-up daily counts for one business, with one day left empty (it counts as 0).
    counts = {first + dt.timedelta(days=i): int(rng.integers(5, 40)) for i in range(31) if i != 9}
    df = spark.createDataFrame([("uber ", d) for d, n in counts.items() for _ in range(n)], "business string, date date")
    got = {r["date"]: r for r in models.daily_volume_forecast(df, first, last, horizon).collect()}
    days = [first + dt.timedelta(days=i) for i in range(31)]
    t = np.arange(31.0)
    n = np.array([counts.get(d, 0) for d in days], dtype=float)
    slope, intercept = np.polyfit(t, n, 1)
    resid = n - (intercept + slope * t)
    dow = np.array([d.isoweekday() % 7 for d in days])
    effect = {k: resid[dow == k].mean() for k in set(dow)}
    sd = np.std(resid - np.array([effect[k] for k in dow]))
    assert len(got) == horizon and {r["business"] for r in got.values()} == {"Uber"}
    for i in range(1, horizon + 1):
        d = last + dt.timedelta(days=i)
        point = intercept + slope * (31 - 1 + i) + effect[d.isoweekday() % 7]
        assert got[d]["forecast_trip_count"] == pytest.approx(max(point, 0.0))
        assert got[d]["lower_trip_count"] == pytest.approx(max(point - 1.96 * sd, 0.0))
        assert got[d]["upper_trip_count"] == pytest.approx(point + 1.96 * sd)
