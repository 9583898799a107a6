"""Travel areas, monthly drift and report versions against results worked out by hand. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tripflow.operators.communities import communities, modularity
from tripflow.operators.drift import monthly_drift
from tripflow.plans import jobs


def test_two_dense_groups_become_two_areas(spark, scratch_dir):
    inside = [(a, b) for group in ("abc", "xyz") for a in group for b in group if a != b]
    edges = spark.createDataFrame([*inside * 3, ("c", "x"), ("a", "a")], "src string, dst string")
    ids = spark.createDataFrame([(i,) for i in "abcxyzqq"], "id string")
    areas, quality = communities(ids, edges, os.path.join(scratch_dir, "areas"))
    found = {}
    for row in areas.collect():
        found.setdefault(row["area"], set()).add(row["id"])
    assert sorted(map(sorted, found.values())) == [["a", "b", "c"], ["q"], ["x", "y", "z"]]
    # 38 edges, 37 inside; 20 leave and 19 enter the first group, 18 leave and 19 enter the second.
    assert quality == pytest.approx(37 / 38 - (20 * 19 + 18 * 19) / 38**2)
    assert communities(ids, edges.limit(0), os.path.join(scratch_dir, "none"))[1] == 0


def test_areas_are_as_good_as_boroughs(spark, medium_dir):
    rows = jobs.travel_areas(spark, medium_dir)
    zones = jobs.zone_lookup(spark, medium_dir).select("LocationID", "Borough").distinct()
    edges = jobs.zone_graph_edges(spark, medium_dir)

    def grouped(names):
        return (edges.join(names.toDF("src", "a"), "src").join(names.toDF("dst", "b"), "dst")
                .groupBy("a", "b").agg(F.count("*").alias("n")))

    quality = rows.first()["quality"]
    assert quality == pytest.approx(modularity(grouped(rows.select("id", "area"))))
    assert quality >= 0.95 * modularity(grouped(zones))
    assert rows.count() == zones.select("LocationID").distinct().count()


def test_drift_of_a_small_table(spark, scratch_dir):
    # January: Uber, Uber; lengths 1, 2. February: Uber, null; lengths 2, 3, so the shares up to 1 differ by a half.
    trips = [("Uber", "2023-01-01", 1.0), ("Uber", "2023-01-02", 2.0), ("Uber", "2023-02-01", 2.0), (None, "2023-02-01", 3.0)]
    e = spark.createDataFrame(trips, "business string, date string, trip_length double").withColumn("date", F.to_date("date"))
    for name in ("pickup_location", "dropoff_location", "time_of_day"):
        e = e.withColumn(name, F.lit("1"))
    for name in ("request_to_pickup", "driver_total_pay", "rideshare_profit"):
        e = e.withColumn(name, F.lit(None).cast("double"))
    got = {(r["Month"], r["column_name"]): r["drift"] for r in monthly_drift(e, os.path.join(scratch_dir, "values")).collect()}
    assert len(got) == 32
    assert (got[2, "business"], got[2, "trip_length"], got[2, "time_of_day"], got[2, "driver_total_pay"]) == (0.5, 0.5, 0.0, None)
    assert got[3, "business"] is None and got[3, "trip_length"] is None
