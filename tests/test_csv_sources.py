"""CSV trip and zone readers, and the week bucketing of the weekly volume."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tripflow.plans import reports
from tripflow.sources.tables import read_trips_csv, read_zones_csv

# Made-up delivered file: columns in a different order, an extra column, a
# quoted comma in a text field, blank and unparsable values.
TRIPS_CSV = """\
rideshare_profit,time_of_day,date,dropoff_location,pickup_location,business,note,trip_length,request_to_pickup,driver_total_pay
1.5,morning,1672531200,10,20,Uber,first,3.25,120,12.00
,"evening, late",1675209600.0,11,,Lyft,second,n/a, 60 ,
2,night,not a date,12,21,Uber,,1e1,0,7.5
"""

ZONES_CSV = """\
service_zone,Zone,Borough,LocationID
Yellow Zone,"Alphabet City, East",Manhattan,4
N/A,,Unknown,264
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_trips_csv_binds_by_header_and_types_leniently(spark, scratch_dir):
    got = read_trips_csv(spark, _write(scratch_dir, "trips.csv", TRIPS_CSV)).orderBy("request_to_pickup").collect()
    assert [r["business"] for r in got] == ["Uber", "Lyft", "Uber"]
    zero, sixty, long_wait = got
    assert zero["date"] is None and zero["trip_length"] == 10.0 and zero["rideshare_profit"] == 2.0
    assert sixty["time_of_day"] == "evening, late" and sixty["pickup_location"] is None
    assert sixty["date"] == dt.date(2023, 2, 1) and sixty["trip_length"] is None
    assert sixty["request_to_pickup"] == 60.0 and sixty["driver_total_pay"] is None
    assert long_wait["date"] == dt.date(2023, 1, 1) and long_wait["driver_total_pay"] == 12.0
    assert "note" not in got[0].asDict()


def test_zones_csv_keeps_text(spark, scratch_dir):
    got = read_zones_csv(spark, _write(scratch_dir, "zones.csv", ZONES_CSV)).orderBy("LocationID").collect()
    assert [tuple(r) for r in got] == [("264", "Unknown", None, "N/A"),
                                       ("4", "Manhattan", "Alphabet City, East", "Yellow Zone")]


def test_week_start_is_the_monday_in_any_time_zone(spark):
    days = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 2),), (dt.date(2023, 1, 8),),
                                  (dt.date(2024, 2, 29),), (None,)], "d date")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = [r[0] for r in days.select(reports.week_start("d")).collect()]
            assert got == [dt.date(2022, 12, 26), dt.date(2023, 1, 2), dt.date(2023, 1, 2),
                           dt.date(2024, 2, 26), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekly_volume_sums_to_the_daily_volume(spark, small_dir):
    from tripflow.plans.context import enriched

    e = enriched(spark, small_dir)
    weekly = reports.weekly_trip_volume(e)
    daily = reports.daily_trip_volume(e)
    assert weekly.agg(F.sum("trip_count")).first()[0] == daily.agg(F.sum("trip_count")).first()[0]
    assert weekly.where(F.dayofweek("week_start") != 2).count() == 0
