"""Pay comparisons against results worked out by hand. All trips are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalize
from tripflow.plans.pay_comparison import earnings_change_breakdown, like_for_like_pay

COLUMNS = """business string, date string, pickup_location string, dropoff_location string, time_of_day string,
    driver_total_pay double, Pickup_Borough string, Dropoff_Borough string"""


def trip(business, month, pay, zone="1", borough="Bronx", period="night"):
    return business, f"2023-{month:02}-05", zone, "2", period, pay, borough, "Queens"


def frame(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).withColumn("date", F.to_date("date"))


def test_effects_of_a_change(spark):
    january = [trip(None, 1, 10.0), trip(None, 1, 10.0), trip(None, 1, 40.0, borough="EWR")]
    # Two more trips at a mean of 20; the Bronx pays 12 instead of 10 for four trips; the rest is the shift of routes.
    february = [trip(None, 2, 12.0)] * 4 + [trip(None, 2, 50.0, borough=None), trip(None, 2, None)]
    others = [trip("Uber", 2, 5.0), trip("Uber", 4, 5.0), trip("Lyft", 5, 5.0), trip("Lyft", 6, 5.0)]
    got = earnings_change_breakdown(frame(spark, january + february + others)).collect()
    assert [tuple(row) for row in got] == [(None, 2, 38.0, 40.0, 8.0, -10.0)]
    again = january + [trip(None, 2, t[5], borough=t[6]) for t in january * 3]
    assert [tuple(row) for row in earnings_change_breakdown(frame(spark, again)).collect()] == [(None, 2, 120.0, 120.0, 0.0, 0.0)]


def test_only_like_trips_are_compared(spark):
    lyft = [trip("Lyft", 1, 8.0), trip("Lyft", 1, 10.0), trip("Lyft", 1, 30.0, zone="3"), trip("Lyft", 1, 99.0, zone="4"),
            trip("Lyft", 2, 9.0)]
    uber = [trip("Uber", 1, 10.0), trip("Uber", 1, 14.0), trip("Uber", 1, 36.0, zone="3"), trip("Uber", 1, 70.0, zone="5"),
            trip("Uber", 1, 70.0, zone="4", period="dusk"), trip("uber", 2, 9.0), trip("Uber", 2, None)]
    for repeated in (uber, uber * 3):
        got = like_for_like_pay(frame(spark, lyft + repeated)).collect()
        assert [tuple(row) for row in got] == [(1, 3, 16.0, 20.0)]
