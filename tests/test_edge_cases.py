"""Edge cases of typing, joins, groups, bounds and ordering on a ten-trip input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import raw_trips_df, text_frame, zones_df
from tripflow.operators.enrich import enrich_trips
from tripflow.plans import reports
from tripflow.schema import TRIP_COLUMNS
from tripflow.sources.tables import type_trips


@pytest.fixture
def enriched(spark):
    return enrich_trips(type_trips(raw_trips_df(spark)), zones_df(spark))


def rows(df, *cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda t: tuple(str(v) for v in t))


def test_unmatched_keys_drop_the_trip(enriched):
    assert enriched.count() == 7
    assert reports.enriched_trip_count(enriched).first()["trip_count"] == 7


def test_typing_is_lenient(spark):
    raw = text_frame(spark, [(" 1672531200.0 ", " 12.50", "n/a", ""), ("N/A", "-3", " ", None),
                             ("2023-03-04", "1e2", "12.345", "99999999999999999999")],
                     ["date", "trip_length", "request_to_pickup", "driver_total_pay"])
    raw = raw.select("*", *[F.lit("x").alias(c) for c in TRIP_COLUMNS if c not in raw.columns])
    got = type_trips(raw).collect()
    assert got[0]["date"] == dt.date(2023, 1, 1)
    assert got[0]["trip_length"] == 12.5
    assert got[0]["request_to_pickup"] is None and got[0]["driver_total_pay"] is None
    assert got[1]["date"] is None and got[1]["trip_length"] == -3.0 and got[1]["request_to_pickup"] is None
    assert got[2]["date"] is None and got[2]["request_to_pickup"] == 12.345
    assert got[2]["driver_total_pay"] == 99999999999999999999.0


def test_missing_column_is_an_error(spark):
    raw = raw_trips_df(spark).drop("time_of_day")
    with pytest.raises(ValueError, match="time_of_day"):
        type_trips(raw)


def test_columns_bind_by_name_not_position(spark):
    raw = raw_trips_df(spark)
    shuffled = raw.select(*reversed(raw.columns))
    assert type_trips(shuffled).collect() == type_trips(raw).collect()


def test_dates_ignore_the_session_time_zone(spark):
    raw = raw_trips_df(spark)
    before = type_trips(raw).select("date").collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = type_trips(raw).select("date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_monthly_counts_keep_months_one_to_five(enriched):
    got = rows(reports.monthly_trip_counts(enriched), "business", "Month", "trip_count")
    assert got == sorted([("Lyft", 1, 1), ("Uber", 1, 2), ("Via", 1, 1), ("Uber", 2, 1)],
                         key=lambda t: tuple(str(v) for v in t))


def test_monthly_money_has_no_month_filter_and_a_null_key(enriched):
    profit = dict(rows(reports.monthly_platform_profit(enriched), "business_month", "platform_profits"))
    assert profit == {"Lyft1": -4.0, "Uber1": 4.0, "Uber2": 3.0, "Uber6": 0.0, "Via1": 2.0, None: 1.0}
    pay = dict(rows(reports.monthly_driver_earnings(enriched), "business_month", "driver_earnings"))
    assert pay == {"Lyft1": 30.0, "Uber1": 30.0, "Uber2": 12.0, "Uber6": 8.0, "Via1": 15.0, None: None}


def test_top_earning_routes_sum_pay_and_rank_nulls_last(enriched):
    got = [(r["Route"], r["total_profit"]) for r in reports.top_earning_routes(enriched).collect()]
    assert got == [("Brooklyn to Brooklyn", 42.0), ("Brooklyn to Staten Island", 30.0),
                   ("Staten Island to Manhattan", 15.0), ("Manhattan to Brooklyn", 8.0),
                   ("Unknown to Unknown", None)]


def test_period_means_keep_every_period_and_order_by_mean(enriched):
    pay = [(r["time_of_day"], r["average_drive_total_pay"]) for r in reports.avg_pay_by_time_of_day(enriched).collect()]
    assert pay == [("evening", 21.0), ("morning", 15.0), ("night", 8.0), ("afternoon", None)]
    length = [(r["time_of_day"], r["average_trip_length"])
              for r in reports.avg_trip_length_by_time_of_day(enriched).collect()]
    assert length == [("evening", 10.0), ("morning", 4.0), ("night", 0.0), ("afternoon", None)]


def test_earning_per_mile_is_a_ratio_of_means(enriched):
    got = dict(rows(reports.earning_per_mile(enriched), "time_of_day", "average_earning_per_mile"))
    assert got["morning"] == pytest.approx(3.75)
    assert got["evening"] == pytest.approx(2.1)
    assert got["night"] is None and got["afternoon"] is None


def test_daily_wait_skips_null_waits_and_is_ordered(enriched):
    got = [(r["day"], r["average_waiting_time"]) for r in reports.daily_avg_wait(enriched).collect()]
    assert got == [(1, 400.0), (2, 200.0)]


def test_low_volume_bounds_are_strict(enriched):
    got = rows(reports.low_volume_borough_periods(enriched), "Pickup_Borough", "trip_count", "time_of_day")
    assert got == sorted([("Brooklyn", 2, "morning"), ("Brooklyn", 2, "evening"), ("Manhattan", 1, "night"),
                          ("Staten Island", 1, "morning")], key=lambda t: tuple(str(v) for v in t))
    assert reports.low_volume_borough_periods(enriched, above=1, below=3).count() == 2
    assert reports.low_volume_borough_periods(enriched, above=1, below=2).count() == 0


def test_count_band_edges(spark):
    zones = zones_df(spark)
    base = ("Uber", "1", "2", "1672531200", "morning", "1", "1", "1", "1")
    trips = [base] * 999 + [("Uber", "4", "2", "1672531200", "evening", "1", "1", "1", "1")] * 1000
    e = enrich_trips(type_trips(raw_trips_df(spark, trips)), zones)
    got = rows(reports.low_volume_borough_periods(e), "Pickup_Borough", "trip_count")
    assert got == [("Brooklyn", 999)]


def test_corridor_is_one_direction(enriched):
    assert rows(reports.corridor_trips(enriched), "Pickup_Borough", "Dropoff_Borough", "Pickup_Zone") == [
        ("Brooklyn", "Staten Island", "Alder")]
    assert reports.corridor_trip_count(enriched).first()["trip_count"] == 1


def test_zone_routes_zero_fill_and_unlisted_business(enriched):
    got = [(r["Route"], r["Lyft"], r["Uber"], r["total_count"]) for r in reports.top_zone_routes(enriched).collect()]
    assert got[0] == ("Alder to Birch", 0, 2, 2)
    assert ("Cedar to Dogwood", 0, 0, 0) in got
    assert (None, 0, 1, 1) in got


def test_top_boroughs_never_exceed_k_with_ties(spark):
    zones = zones_df(spark)
    trips = [("Uber", z, "1", "1672531200", "morning", "1", "1", "1", "1") for z in ("1", "3", "4", "5", "6")]
    e = enrich_trips(type_trips(raw_trips_df(spark, trips)), zones)
    got = [r["Pickup_Borough"] for r in reports.top_pickup_boroughs(e, k=2).collect()]
    assert sorted(got) == ["Brooklyn", "Manhattan"]


def test_repeated_lookup_line_doubles_trips(spark):
    zones = zones_df(spark, [("1", "Brooklyn", "Alder", "Boro Zone")] * 2 + [("2", "Brooklyn", "Birch", "Boro Zone")])
    trips = [("Uber", "1", "1", "1672531200", "morning", "1", "1", "1", "1"),
             ("Uber", "1", "2", "1672531200", "morning", "1", "1", "1", "1")]
    e = enrich_trips(type_trips(raw_trips_df(spark, trips)), zones)
    assert e.count() == 4 + 2


def test_log_values_null_when_not_positive(enriched):
    got = dict(rows(reports.log_platform_profit(enriched), "business_month", "log_platform_profit"))
    assert got["Lyft1"] is None and got["Uber6"] is None
    assert got["Uber1"] == pytest.approx(0.6020599913)
    labels = {r["business_month"] for r in reports.log_trip_counts(enriched).collect()}
    assert "Uber-1" in labels


def test_borough_period_grid_has_zeros(enriched):
    got = reports.borough_period_counts(enriched).collect()
    boroughs = {r["Pickup_Borough"] for r in got}
    assert len(got) == 4 * len(boroughs)
    assert {(r["Pickup_Borough"], r["time_of_day"]): r["trip_count"] for r in got}[("Brooklyn", "night")] == 0


def test_results_do_not_depend_on_partitioning(spark):
    e1 = enrich_trips(type_trips(raw_trips_df(spark)), zones_df(spark))
    e8 = enrich_trips(type_trips(raw_trips_df(spark).repartition(8)), zones_df(spark))
    for fn in (reports.monthly_business_summary, reports.borough_route_summary, reports.time_of_day_summary):
        assert sorted(map(str, fn(e1).collect())) == sorted(map(str, fn(e8).collect()))


def test_duplicate_rows_are_exact_despite_shared_fingerprints(spark):
    from tripflow.operators.quality import duplicate_rows

    # Made-up rows: the hash skips nulls, so ("a", None) and (None, "a") share a
    # fingerprint although they differ; each occurs once and must not be reported.
    rows = [("a", None), (None, "a"), ("a", None), ("b", "b"), ("b", "b"), ("b", "b"), ("b ", "b"),
            (None, None), (None, None), ("12", "x"), ("12.0", "x")]
    df = spark.createDataFrame(rows, "p string, q string")
    expected = [("a", None, 2), ("b", "b", 3), (None, None, 2)]
    assert sorted(map(tuple, duplicate_rows(df, ["p", "q"]).collect()), key=str) == sorted(expected, key=str)


def test_duplicate_rows_are_counted_only_once_dealt_by_value(spark):
    """Counting before the shuffle would hold nearly every row that a task scans in memory."""
    from tripflow.operators.quality import duplicate_rows

    df = text_frame(spark, [("a", "b"), ("a", "b")], ["p", "q"])
    plan = duplicate_rows(df, ["p", "q"])._jdf.queryExecution().executedPlan().toString()
    counting, dealing = plan.split("Exchange hashpartitioning(p")
    assert "Aggregate" in counting and "Aggregate" not in dealing


def test_rows_that_occur_once_are_left_out_before_they_are_dealt(spark):
    from tripflow.operators.quality import rows_that_may_repeat

    df = spark.range(3000).selectExpr("cast(id % 2990 as string) as p", "cast(null as string) as q")
    some = [r["p"] for r in rows_that_may_repeat(df, ["p", "q"]).collect()]
    assert all(some.count(str(i)) == 2 for i in range(10)) and len(some) < 30


def test_duplicate_rows_are_exact_with_a_full_bitmap(spark, monkeypatch):
    from tripflow.operators import quality

    monkeypatch.setattr(quality, "BITMAP_WORDS", 1)
    df = spark.range(3000).selectExpr("cast(id % 2000 as string) as p", "nullif(id % 2, 0) as q")
    got = {(r["p"], r["q"]): r["copies"] for r in quality.duplicate_rows(df, ["p", "q"]).collect()}
    assert got == {(str(i), i % 2 or None): 2 for i in range(1000)}


def test_sums_and_numbers_keep_every_digit(spark):
    from tripflow.functions.aggregates import exact_mean, exact_sum
    from tripflow.functions.parsing import epoch_seconds, lenient_number, utc_date

    def total(*texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_number("t").alias("x"))
        return tuple(df.agg(exact_sum(df["x"]), exact_mean(df["x"])).first())

    assert total("0.004", "0.004", "0.004") == (0.012, 0.004)
    assert total("12.345", "n/a", None) == (12.345, 12.345)
    assert total("99999999999999999999", "1e30") == (1e20 + 1e30, (1e20 + 1e30) / 2)
    assert total("0.00000000004") == (4e-11, 4e-11)
    assert total("NaN", "Infinity", "1d", "") == (None, None)
    days = spark.createDataFrame([("1672531199.9999999",), ("1672531200.0",), ("x",)], "t string")
    assert [str(r[0]) for r in days.select(utc_date(epoch_seconds("t"))).collect()] == ["2022-12-31", "2023-01-01", "None"]
