"""The trip analyses, each a function of enriched trips returning a DataFrame.

Every analysis is one declarative plan: a single scan of the trips, the two
broadcast zone joins and a partial-then-final aggregation, so heavy keys
(one business holds most trips, one airport a tenth of the pickups) are
combined inside each task before any shuffle. Rankings and label grids run
on the aggregated rows only. The saved reports (monthly counts, money and
wait by day) are aggregates of :func:`daily_business_rollup`, so a run that
writes all of them reads the trips once and the small rollup thereafter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.aggregates import (
    exact_mean,
    exact_sum,
    float32_sum,
    log10_positive,
    partial_sums,
    sum_of_partials,
)
from tripflow.functions.labels import business_month, route_label
from tripflow.operators.ranking import per_label, top_k, top_k_per_group
from tripflow.schema import BUSINESSES, MAIN_MONTHS, PERIODS, enriched_columns

# ---------------------------------------------------------------- counts


def enriched_trip_count(e: DataFrame) -> DataFrame:
    """Rows that survive both zone joins."""
    return e.agg(F.count(F.lit(1)).alias("trip_count"))


def daily_business_rollup(e: DataFrame) -> DataFrame:
    """Per business and date: trips, exact pay and profit sums and the wait sum and count.

    Money and wait sums are stored in parts that add up exactly at any
    coarser grain. Its size is bounded by businesses x dates, not by
    the trips; every saved report (monthly counts, money and wait by day) is
    an aggregate of it. Null businesses and dates are groups like any other.
    """
    return e.groupBy("business", "date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        *partial_sums(F.col("driver_total_pay"), "driver_total_pay"),
        *partial_sums(F.col("rideshare_profit"), "rideshare_profit"),
        *partial_sums(F.col("request_to_pickup"), "request_to_pickup"),
        F.count("request_to_pickup").alias("request_to_pickup_count"),
    )


def monthly_trip_counts(e: DataFrame, months: Sequence[int] | None = MAIN_MONTHS) -> DataFrame:
    """Trips per business and month number (any year); ``months=None`` keeps every month."""
    return monthly_trip_counts_from_rollup(daily_business_rollup(e), months)


def monthly_trip_counts_from_rollup(r: DataFrame, months: Sequence[int] | None = MAIN_MONTHS) -> DataFrame:
    """:func:`monthly_trip_counts` from a :func:`daily_business_rollup`."""
    m = F.month("date")
    rows = r.where(m.isNotNull()) if months is None else r.where(m.isin(list(months)))
    return (rows.groupBy("business", m.alias("Month"))
            .agg(F.sum("trip_count").alias("trip_count")))


def daily_trip_volume(e: DataFrame) -> DataFrame:
    """Trips per calendar date and business."""
    return (e.where(F.col("date").isNotNull()).groupBy("date", "business")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def week_start(date) -> F.Column:
    """The Monday that starts the ISO week of ``date`` (date arithmetic only, no time zone)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_trip_volume(e: DataFrame) -> DataFrame:
    """Trips per ISO week (keyed by its Monday) and business: the coarser series behind the daily one."""
    return (e.where(F.col("date").isNotNull())
            .groupBy(week_start("date").alias("week_start"), "business")
            .agg(F.count(F.lit(1)).alias("trip_count")))


# ---------------------------------------------------------------- money per month


def _by_business_month(r: DataFrame, measure: str, name: str) -> DataFrame:
    key = business_month(F.col("business"), F.month("date")).alias("business_month")
    return r.groupBy(key).agg(sum_of_partials(measure).alias(name))


def _float32_by_business_month(e: DataFrame, measure: str, name: str) -> DataFrame:
    key = business_month(F.col("business"), F.month("date")).alias("business_month")
    return e.groupBy(key).agg(float32_sum(F.col(measure)).alias(name))


def monthly_platform_profit(e: DataFrame, float32: bool = False) -> DataFrame:
    """Sum of rideshare_profit per ``Uber5``-style label, every month; ``float32`` narrows each value first."""
    if float32:
        return _float32_by_business_month(e, "rideshare_profit", "platform_profits")
    return monthly_platform_profit_from_rollup(daily_business_rollup(e))


def monthly_platform_profit_from_rollup(r: DataFrame) -> DataFrame:
    """:func:`monthly_platform_profit` (exact sums) from a :func:`daily_business_rollup`."""
    return _by_business_month(r, "rideshare_profit", "platform_profits")


def monthly_driver_earnings(e: DataFrame, float32: bool = False) -> DataFrame:
    """Sum of driver_total_pay per ``Uber5``-style label, every month."""
    if float32:
        return _float32_by_business_month(e, "driver_total_pay", "driver_earnings")
    return monthly_driver_earnings_from_rollup(daily_business_rollup(e))


def monthly_driver_earnings_from_rollup(r: DataFrame) -> DataFrame:
    """:func:`monthly_driver_earnings` (exact sums) from a :func:`daily_business_rollup`."""
    return _by_business_month(r, "driver_total_pay", "driver_earnings")


def log_trip_counts(e: DataFrame) -> DataFrame:
    """Monthly counts with an ``Uber-1`` label and the base-10 logarithm of the count."""
    return log_trip_counts_from_rollup(daily_business_rollup(e))


def log_trip_counts_from_rollup(r: DataFrame) -> DataFrame:
    """:func:`log_trip_counts` from a :func:`daily_business_rollup`."""
    c = monthly_trip_counts_from_rollup(r)
    return c.select(
        "business", "Month", "trip_count",
        business_month(F.col("business"), F.col("Month"), "-").alias("business_month"),
        F.log10("trip_count").alias("log_trip_count"),
    )


def log_platform_profit(e: DataFrame) -> DataFrame:
    """Monthly platform profit with its base-10 logarithm, null where the total is not positive."""
    return log_platform_profit_from_rollup(daily_business_rollup(e))


def log_platform_profit_from_rollup(r: DataFrame) -> DataFrame:
    """:func:`log_platform_profit` from a :func:`daily_business_rollup`."""
    p = monthly_platform_profit_from_rollup(r)
    return p.select("business_month", "platform_profits",
                    log10_positive(F.col("platform_profits")).alias("log_platform_profit"))


def log_driver_earnings(e: DataFrame) -> DataFrame:
    """Monthly driver earnings with its base-10 logarithm, null where the total is not positive."""
    return log_driver_earnings_from_rollup(daily_business_rollup(e))


def log_driver_earnings_from_rollup(r: DataFrame) -> DataFrame:
    """:func:`log_driver_earnings` from a :func:`daily_business_rollup`."""
    d = monthly_driver_earnings_from_rollup(r)
    return d.select("business_month", "driver_earnings",
                    log10_positive(F.col("driver_earnings")).alias("log_drivers_earnings"))


def monthly_business_summary(e: DataFrame) -> DataFrame:
    """Volume, pay, profit, mean wait and mean length per business and month, in one pass."""
    return e.groupBy("business", F.month("date").alias("Month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum(F.col("driver_total_pay")).alias("driver_earnings"),
        exact_sum(F.col("rideshare_profit")).alias("platform_profits"),
        exact_mean(F.col("request_to_pickup")).alias("avg_wait"),
        exact_mean(F.col("trip_length")).alias("avg_trip_length"),
    )


# ---------------------------------------------------------------- rankings


def _top_boroughs(e: DataFrame, borough: str, k: int, months: Sequence[int]) -> DataFrame:
    m = F.month("date")
    counts = (e.where(m.isin(list(months))).groupBy(borough, m.alias("Month"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    ranked = top_k_per_group(counts, ["Month"], [F.desc("trip_count"), F.asc_nulls_last(borough)], k)
    return ranked.select(borough, "Month", "trip_count")


def top_pickup_boroughs(e: DataFrame, k: int = 5, months: Sequence[int] = MAIN_MONTHS) -> DataFrame:
    """The ``k`` busiest pickup boroughs of each month; ties by borough ascending, nulls last."""
    return _top_boroughs(e, "Pickup_Borough", k, months)


def top_dropoff_boroughs(e: DataFrame, k: int = 5, months: Sequence[int] = MAIN_MONTHS) -> DataFrame:
    """The ``k`` busiest dropoff boroughs of each month."""
    return _top_boroughs(e, "Dropoff_Borough", k, months)


def top_earning_routes(e: DataFrame, k: int = 30) -> DataFrame:
    """Borough pairs with the most total driver pay (named total_profit in the report)."""
    sums = e.groupBy("Pickup_Borough", "Dropoff_Borough").agg(exact_sum(F.col("driver_total_pay")).alias("total_profit"))
    best = top_k(sums, [F.desc_nulls_last("total_profit"), F.asc_nulls_last("Pickup_Borough"),
                        F.asc_nulls_last("Dropoff_Borough")], k)
    return best.select("total_profit", route_label(F.col("Pickup_Borough"), F.col("Dropoff_Borough")).alias("Route"))


def top_zone_routes(e: DataFrame, k: int = 10, businesses: Sequence[str] = BUSINESSES) -> DataFrame:
    """Busiest zone-name routes with a zero-filled count per listed business and their total."""
    per_business = [F.count_if(F.col("business") == F.lit(b)).alias(b) for b in businesses]
    counts = e.groupBy("Pickup_Zone", "Dropoff_Zone").agg(*per_business)
    total = sum((F.col(b) for b in businesses[1:]), F.col(businesses[0]))
    counts = counts.withColumn("total_count", total)
    best = top_k(counts, [F.desc("total_count"), F.asc_nulls_last("Pickup_Zone"), F.asc_nulls_last("Dropoff_Zone")], k)
    return best.select(*businesses, "total_count", route_label(F.col("Pickup_Zone"), F.col("Dropoff_Zone")).alias("Route"))


def borough_route_summary(e: DataFrame) -> DataFrame:
    """Volume, pay, profit and mean length for every borough-to-borough route."""
    return e.groupBy("Pickup_Borough", "Dropoff_Borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum(F.col("driver_total_pay")).alias("total_driver_pay"),
        exact_sum(F.col("rideshare_profit")).alias("total_profit"),
        exact_mean(F.col("trip_length")).alias("avg_trip_length"),
    )


def zone_route_counts(e: DataFrame) -> DataFrame:
    """Trips per ordered pair of zone ids: the weighted edge list of the zone graph."""
    return (e.groupBy("pickup_location", "dropoff_location")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def busiest_pickup_zones_by_month(e: DataFrame, k: int = 10, months: Sequence[int] = MAIN_MONTHS) -> DataFrame:
    """The ``k`` pickup zones with most trips in each month, ranked 1..k; ties by id text."""
    m = F.month("date")
    counts = (e.where(m.isin(list(months)))
              .groupBy(m.alias("Month"), "pickup_location", "Pickup_Zone", "Pickup_Borough")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    ranked = top_k_per_group(counts, ["Month"], [F.desc("trip_count"), F.asc("pickup_location")], k,
                             rank_col="rank_in_month")
    return ranked.select("Month", F.col("rank_in_month").cast("int").alias("rank_in_month"), "pickup_location",
                         "Pickup_Zone", "Pickup_Borough", "trip_count")


def business_share_by_borough(e: DataFrame) -> DataFrame:
    """Each business's share of the trips of each pickup borough."""
    counts = e.groupBy("Pickup_Borough", "business").agg(F.count(F.lit(1)).alias("trip_count"))
    borough_total = F.sum("trip_count").over(Window.partitionBy("Pickup_Borough"))
    return counts.withColumn("share", F.col("trip_count") / borough_total)


def service_zone_flows(e: DataFrame) -> DataFrame:
    """Trips, driver pay and mean length between service zone types."""
    return e.groupBy("Pickup_service_zone", "Dropoff_service_zone").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum(F.col("driver_total_pay")).alias("total_driver_pay"),
        exact_mean(F.col("trip_length")).alias("avg_trip_length"),
    )


# ---------------------------------------------------------------- periods of the day


def _ordered_desc(df: DataFrame, measure: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(measure), F.asc("time_of_day"))


def avg_pay_by_time_of_day(e: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Mean driver pay per period, one row per listed period, highest first."""
    out = per_label(e, "time_of_day", periods, [exact_mean(F.col("driver_total_pay")).alias("average_drive_total_pay")])
    return _ordered_desc(out, "average_drive_total_pay")


def avg_trip_length_by_time_of_day(e: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Mean trip length per period, highest first."""
    out = per_label(e, "time_of_day", periods, [exact_mean(F.col("trip_length")).alias("average_trip_length")])
    return _ordered_desc(out, "average_trip_length")


def time_of_day_summary(e: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Trips, mean pay, mean length and their ratio per period, in one aggregate."""
    out = per_label(e, "time_of_day", periods, [
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean(F.col("driver_total_pay")).alias("average_drive_total_pay"),
        exact_mean(F.col("trip_length")).alias("average_trip_length"),
    ])
    return out.select(
        "time_of_day",
        F.coalesce(F.col("trip_count"), F.lit(0).cast("long")).alias("trip_count"),
        "average_drive_total_pay",
        "average_trip_length",
        F.try_divide("average_drive_total_pay", "average_trip_length").alias("average_earning_per_mile"),
    )


def earning_per_mile(e: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Mean pay divided by mean length per period; null on a missing mean or a zero length mean."""
    s = time_of_day_summary(e, periods)
    return s.select("time_of_day", "average_earning_per_mile")


def low_volume_borough_periods(e: DataFrame, above: int = 0, below: int = 1000,
                               periods: Sequence[str] = PERIODS) -> DataFrame:
    """Pickup borough and period pairs with ``above < trips < below``, both bounds strict."""
    counts = (e.where(F.col("time_of_day").isin(list(periods)))
              .groupBy("Pickup_Borough", "time_of_day").agg(F.count(F.lit(1)).alias("trip_count")))
    kept = counts.where((F.col("trip_count") > above) & (F.col("trip_count") < below))
    return kept.select("Pickup_Borough", "trip_count", "time_of_day")


def period_trips_by_borough(e: DataFrame, *periods: str) -> DataFrame:
    """Trips per pickup borough in each of the named periods."""
    counts = (e.where(F.col("time_of_day").isin(list(periods)))
              .groupBy("Pickup_Borough", "time_of_day").agg(F.count(F.lit(1)).alias("trip_count")))
    return counts.select("Pickup_Borough", "trip_count", "time_of_day")


def borough_period_counts(e: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Trips per pickup borough and period, every pair present (zeros included)."""
    per_period = [F.count_if(F.col("time_of_day") == F.lit(p)).alias(p) for p in periods]
    wide = e.groupBy("Pickup_Borough").agg(*per_period)
    stacked = F.explode(F.array(*[F.struct(F.lit(p).alias("time_of_day"), F.col(p).alias("trip_count"))
                                  for p in periods])).alias("_cell")
    return wide.select("Pickup_Borough", stacked).select("Pickup_Borough", "_cell.time_of_day", "_cell.trip_count")


def wait_by_borough_and_period(e: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Trips and mean wait per pickup borough and period."""
    return (e.where(F.col("time_of_day").isin(list(periods)))
            .groupBy("Pickup_Borough", "time_of_day")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 exact_mean(F.col("request_to_pickup")).alias("average_waiting_time")))


# ---------------------------------------------------------------- waiting time by day


def daily_avg_wait(e: DataFrame, month: int = 1) -> DataFrame:
    """Mean wait per day of month for trips of month number ``month`` (any year), by day."""
    return daily_avg_wait_from_rollup(daily_business_rollup(e), month)


def _mean_wait() -> F.Column:
    return F.try_divide(sum_of_partials("request_to_pickup"), F.sum("request_to_pickup_count"))


def daily_avg_wait_from_rollup(r: DataFrame, month: int = 1) -> DataFrame:
    """:func:`daily_avg_wait` from a :func:`daily_business_rollup`."""
    rows = r.where(F.month("date") == F.lit(month))
    out = rows.groupBy(F.dayofmonth("date").alias("day")).agg(_mean_wait().alias("average_waiting_time"))
    return out.orderBy("day")


def daily_avg_wait_all_months(e: DataFrame) -> DataFrame:
    """Trips and mean wait for every calendar date."""
    return daily_avg_wait_all_months_from_rollup(daily_business_rollup(e))


def daily_avg_wait_all_months_from_rollup(r: DataFrame) -> DataFrame:
    """:func:`daily_avg_wait_all_months` from a :func:`daily_business_rollup`."""
    return (r.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.sum("trip_count").alias("trip_count"), _mean_wait().alias("average_waiting_time")))


# ---------------------------------------------------------------- corridors and previews


def corridor_trips(e: DataFrame, origin: str = "Brooklyn", dest: str = "Staten Island") -> DataFrame:
    """Trips from borough ``origin`` to borough ``dest``, one direction only, repeats kept."""
    rows = e.where((F.col("Pickup_Borough") == F.lit(origin)) & (F.col("Dropoff_Borough") == F.lit(dest)))
    return rows.select("Pickup_Borough", "Dropoff_Borough", "Pickup_Zone")


def corridor_trip_count(e: DataFrame, origin: str = "Brooklyn", dest: str = "Staten Island") -> DataFrame:
    """Number of corridor trips."""
    return corridor_trips(e, origin, dest).agg(F.count(F.lit(1)).alias("trip_count"))


def preview(e: DataFrame, n: int = 10) -> DataFrame:
    """``n`` arbitrary enriched rows for a quick look (not a random sample)."""
    return e.select(*enriched_columns()).limit(n)


CUBE_DIMENSIONS = ("business", "Month", "Pickup_Borough", "time_of_day")


def trip_metrics_cube(e: DataFrame) -> DataFrame:
    """Trips, money, mean wait and length for every subset of business, month, pickup borough and period.

    ``level`` names the subset (empty for the grand total), which tells a null value from a dimension left out. The
    trips are aggregated once at the finest level; all others come from its sums.
    """
    measures = {"pay": "driver_total_pay", "profit": "rideshare_profit", "wait": "request_to_pickup", "length": "trip_length"}
    finest = e.withColumn("Month", F.month("date")).groupBy(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("trips"), *[x for name, c in measures.items() for x in partial_sums(F.col(c), name)],
        *[F.count(c).alias(f"{name}_count") for name, c in measures.items()])
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    return finest.cube(*CUBE_DIMENSIONS).agg(
        level.alias("level"), F.sum("trips").alias("trip_count"), sum_of_partials("pay").alias("driver_earnings"),
        sum_of_partials("profit").alias("platform_profits"),
        F.try_divide(sum_of_partials("wait"), F.sum("wait_count")).alias("avg_wait"),
        F.try_divide(sum_of_partials("length"), F.sum("length_count")).alias("avg_trip_length"),
    ).select("level", *CUBE_DIMENSIONS, "trip_count", "driver_earnings", "platform_profits", "avg_wait", "avg_trip_length")
