"""Clean trips, round trips, volume breakdowns and streamed zone spikes on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tripflow.operators.anomalies import daily_volume_zscores, volume_breakdown
from tripflow.operators.round_trips import round_trips


def test_round_trips_equal_all_triples(spark):
    rng = random.Random(5)
    ids = [str(i) for i in range(1, 15)]
    # Zone 9 is linked with every zone, in both directions.
    trips = Counter((a, b) for a, b in itertools.product(ids, ids) if "9" in (a, b) or rng.random() < 0.3
                    for _ in range(rng.randint(1, 9)))
    expected = {(a, b, c, min(trips[a, b], trips[b, c], trips[c, a])) for a, b, c in itertools.permutations(ids, 3)
                if a < b and a < c and trips[a, b] and trips[b, c] and trips[c, a]}
    routes = spark.createDataFrame([(a, b, n) for (a, b), n in trips.items() if n] + [(None, "1", 3)],
                                   "src string, dst string, trips long")
    got = [tuple(row) for row in round_trips(routes).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    turned = round_trips(routes.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "trips"))
    assert {tuple(row) for row in turned.collect()} == {(a, c, b, n) for a, b, c, n in expected}
    assert round_trips(routes.limit(0)).isEmpty()


def test_a_hub_adds_no_triangles_of_its_own_pairs(spark):
    # A zone linked with 2,000 others, of which only two are linked with each other.
    spokes = [("hub", f"z{i:04}", 1) for i in range(2000)] + [(f"z{i:04}", "hub", 2) for i in range(2000)]
    routes = spark.createDataFrame([*spokes, ("z0003", "z0007", 5)], "src string, dst string, trips long")
    assert [tuple(row) for row in round_trips(routes).collect()] == [("hub", "z0003", "z0007", 1)]


def test_differences_of_an_abnormal_day_add_up(spark):
    first, last = dt.date(2023, 3, 1), dt.date(2023, 3, 20)
    days = [first + dt.timedelta(i) for i in range(20)]
    rows = [("Uber", "Bronx", "Bronx", "night", d) for d in days] + [(None, "Queens", "Bronx", "night", days[7])] * 30
    rows += [("Lyft", "Queens", "EWR", "night", days[3]), ("Lyft", "Queens", "EWR", "night", last + dt.timedelta(1))]
    e = spark.createDataFrame(rows, "business string, Pickup_Borough string, Dropoff_Borough string, time_of_day string, date date")
    got = volume_breakdown(e, first, last).collect()
    assert {row["date"] for row in got} == {days[7]}
    assert {(r["value"], r["trip_count"], r["mean_count"], r["difference"]) for r in got if r["dimension"] == "business"} == {
        ("Uber", 1, 1.0, 0.0), (None, 30, 1.5, 28.5), ("Lyft", 0, 0.05, -0.05)}
    day = daily_volume_zscores(e, first, last).where("is_anomaly").first()
    for dimension in ("business", "Pickup_Borough", "Dropoff_Borough", "time_of_day"):
        total = sum(row["difference"] for row in got if row["dimension"] == dimension)
        assert total == pytest.approx(day["trip_count"] - day["mean_count"])
    assert volume_breakdown(e.where(F.col("business") == "Uber"), first, last).isEmpty()
