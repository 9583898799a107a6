"""Approximate aggregates for cheap answers at scale.

All of them are mergeable sketches computed partially in every task and
combined after the shuffle (HyperLogLog++ for distinct counts, Greenwald-
Khanna quantile summaries for percentiles), so their cost is one scan and a
shuffle of sketches, independent of how skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.ranking import per_label
from tripflow.schema import MAIN_MONTHS, PERIODS


def distinct_routes_per_month(e: DataFrame, rsd: float = 0.01, months: Sequence[int] = MAIN_MONTHS) -> DataFrame:
    """Estimated distinct (pickup, dropoff) id pairs per month; ``rsd`` is the relative standard deviation."""
    m = F.month("date")
    route = F.concat_ws("\u0001", F.col("pickup_location"), F.col("dropoff_location"))
    return (e.where(m.isin(list(months))).groupBy(m.alias("Month"))
            .agg(F.approx_count_distinct(route, rsd).alias("distinct_routes")))


def wait_quantiles_by_borough(e: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate wait quantiles per pickup borough; rank error is at most 1/accuracy."""
    q = F.percentile_approx("request_to_pickup", list(quantiles), accuracy)
    out = (e.where(F.col("request_to_pickup").isNotNull()).groupBy("Pickup_Borough")
           .agg(q.alias("_q")))
    names = [f"wait_p{round(x * 100):d}" for x in quantiles]
    return out.select("Pickup_Borough", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def median_pay_by_period(e: DataFrame, periods: Sequence[str] = PERIODS, accuracy: int = 10000) -> DataFrame:
    """Approximate median driver pay per listed period; null for a period without pay values."""
    return per_label(e, "time_of_day", periods,
                     [F.percentile_approx("driver_total_pay", 0.5, accuracy).alias("median_pay")])


def heavy_routes(e: DataFrame, share: float = 0.01) -> DataFrame:
    """Zone id pairs carrying at least ``share`` of all trips, with their trip counts.

    The pair domain is bounded by the square of the zone count, so the exact
    grouped count (combined inside each task before the shuffle) is as cheap
    as a sketch and has no error; only pairs at or above the threshold are kept.
    """
    counts = e.groupBy("pickup_location", "dropoff_location").agg(F.count(F.lit(1)).alias("est_trip_count")).checkpoint()
    total = counts.agg(F.sum("est_trip_count")).first()[0] or 0
    return (counts.where(F.col("est_trip_count") >= F.lit(share) * F.lit(total))
            .select("pickup_location", "dropoff_location", "est_trip_count"))


def sampled_monthly_counts(e: DataFrame, fraction: float = 0.01, seed: int = 7,
                           months: Sequence[int] = MAIN_MONTHS) -> DataFrame:
    """Monthly trips per business estimated from an independent Bernoulli sample of the rows."""
    m = F.month("date")
    kept = e.where(m.isin(list(months))).sample(withReplacement=False, fraction=fraction, seed=seed)
    return (kept.groupBy("business", m.alias("Month"))
            .agg(F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("est_trip_count")))
