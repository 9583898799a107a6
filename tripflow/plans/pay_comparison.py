"""Fair comparisons of driver pay: between two months of one business, and between businesses on like trips.

Both reduce the trips to sums per group of like trips first, so no trip is joined with another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.aggregates import exact_sum
from tripflow.schema import MAIN_MONTHS, PERIODS


def _paid(e: DataFrame, months: Sequence[int]) -> DataFrame:
    """Trips with a known pay in the given months (of any year), with their ``Month``."""
    return e.withColumn("Month", F.month("date")).where(F.col("Month").isin(list(months)) & F.col("driver_total_pay").isNotNull())


def earnings_change_breakdown(e: DataFrame, months: Sequence[int] = MAIN_MONTHS) -> DataFrame:
    """Why a business's driver earnings changed from the month before: more trips, other pay, or other routes.

    ``volume_effect`` is the change in trips at the mean pay of the month before; ``rate_effect`` the change in mean
    pay on routes (pickup and dropoff borough) driven in both months, for this month's trips; ``mix_effect`` the rest.
    A month has a row if the business has trips in it and in the month before.
    """
    routes = ["Pickup_Borough", "Dropoff_Borough"]
    sums = _paid(e, months).groupBy("business", "Month", *routes).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("driver_total_pay")).alias("pay"))
    # Each month's sums count once as its own and once as those before the next month.
    uses = sums.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("Month", F.col("Month") + F.col("later"))
    now, before = F.col("later") == 0, F.col("later") == 1
    pairs = uses.groupBy("business", "Month", *routes).agg(
        F.sum(F.when(now, F.col("n"))).alias("n"), F.sum(F.when(now, F.col("pay"))).alias("pay"),
        F.sum(F.when(before, F.col("n"))).alias("n_before"), F.sum(F.when(before, F.col("pay"))).alias("pay_before"))
    # Null, and so left out of the sum, where the route lacks trips in one of the two months.
    rate = F.col("pay") - F.col("n") * F.col("pay_before") / F.col("n_before")
    months_of = pairs.groupBy("business", "Month").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_before")], *[exact_sum(F.col(c)).alias(c) for c in ("pay", "pay_before")],
        F.coalesce(F.sum(rate), F.lit(0.0)).alias("rate")).where("n > 0 and n_before > 0")
    change = F.col("pay") - F.col("pay_before")
    volume = (F.col("n") - F.col("n_before")) * F.col("pay_before") / F.col("n_before")

    def rounded(value: Column, name: str) -> Column:
        return F.round(value, 6).alias(name)

    return months_of.select("business", "Month", rounded(change, "earnings_change"), rounded(volume, "volume_effect"),
                            rounded(F.col("rate"), "rate_effect"), rounded(change - volume - F.col("rate"), "mix_effect"))


def like_for_like_pay(e: DataFrame, business: str = "Lyft", other: str = "Uber", months: Sequence[int] = MAIN_MONTHS,
                      periods: Sequence[str] = PERIODS) -> DataFrame:
    """Mean pay of one business's trips per month, beside what the other pays for like trips.

    Trips are alike in month, both zones and period. Trips that the other business has nothing like are left out; each
    of the rest stands against the mean pay of all the other's trips like it.
    """
    def of(name: str, value: Column) -> Column:
        return F.when(F.col("business") == name, value)

    pay = F.col("driver_total_pay")
    alike = (_paid(e, months).where(F.col("business").isin(business, other) & F.col("time_of_day").isin(list(periods)))
             .groupBy("Month", "pickup_location", "dropoff_location", "time_of_day")
             .agg(F.count(of(business, pay)).alias("n"), exact_sum(of(business, pay)).alias("pay"),
                  F.count(of(other, pay)).alias("n_other"), exact_sum(of(other, pay)).alias("pay_other"))
             .where("n > 0 and n_other > 0"))
    matched = alike.groupBy("Month").agg(
        F.sum("n").alias("matched_trips"), exact_sum(F.col("pay")).alias("pay"),
        F.sum(F.col("n") * F.col("pay_other") / F.col("n_other")).alias("pay_other"))
    return matched.select("Month", "matched_trips", (F.col("pay") / F.col("matched_trips")).alias(f"{business.lower()}_pay"),
                          (F.col("pay_other") / F.col("matched_trips")).alias(f"{other.lower()}_pay"))
