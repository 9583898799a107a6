"""Volume and value anomalies.

Statistics are computed on aggregates whose size is bounded by the key
domain (dates of a range, zones x dates, borough x period), then joined back
where trip-level rows are scored, always with the small side broadcast after
a bounded size check. Nothing gathers the trips of one group into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.enrich import fits_broadcast
from tripflow.schema import PERIODS


def _small(df: DataFrame) -> DataFrame:
    """A table of statistics, computed once and broadcast if it is small."""
    stored = df.checkpoint()
    return F.broadcast(stored) if fits_broadcast(stored) else stored


def _join_groups(rows: DataFrame, stats: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join the statistics of each row's group; null keys are groups like any other."""
    renamed = stats.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [rows[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return rows.join(renamed, same, how).drop(*[f"_{k}" for k in keys])


def calendar(spark, first: dt.date, last: dt.date, name: str = "date") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def volume_zscores(counts: DataFrame, first: dt.date, last: dt.date, threshold: float = 3.0) -> DataFrame:
    """``counts`` (date, trip_count) over every date of a range, with the range's mean, population sd and z-score."""
    days = calendar(counts.sparkSession, first, last)
    daily = days.join(counts, "date", "left").select(
        "date", F.coalesce("trip_count", F.lit(0).cast("long")).alias("trip_count")).checkpoint()
    # The range statistics are two numbers; they come back as literals for the per-date score.
    stats = daily.agg(F.avg("trip_count").alias("m"), F.stddev_pop("trip_count").alias("sd")).first()
    out = daily.withColumn("mean_count", F.lit(stats["m"]).cast("double")).withColumn(
        "sd_count", F.lit(stats["sd"]).cast("double"))
    z = F.when(F.col("sd_count") > 0, (F.col("trip_count") - F.col("mean_count")) / F.col("sd_count"))
    return out.select("date", "trip_count", "mean_count", "sd_count", z.alias("z_score"),
                      F.coalesce(F.abs(z) >= F.lit(threshold), F.lit(False)).alias("is_anomaly"))


def daily_volume_zscores(e: DataFrame, first: dt.date, last: dt.date, threshold: float = 3.0) -> DataFrame:
    """Trips per date of a range (0 included) with the range's mean, population sd and z-score."""
    counts = (e.where(F.col("date").between(F.lit(first), F.lit(last))).groupBy("date")
              .agg(F.count(F.lit(1)).alias("trip_count")))
    return volume_zscores(counts, first, last, threshold)


VOLUME_DIMENSIONS = ("business", "Pickup_Borough", "Dropoff_Borough", "time_of_day")


def volume_breakdown(e: DataFrame, first: dt.date, last: dt.date, threshold: float = 3.0,
                     dimensions: Sequence[str] = VOLUME_DIMENSIONS) -> DataFrame:
    """For each date of abnormal volume, what every value of the dimensions adds to the surplus or shortfall.

    A value that occurs anywhere in the range has a row for every such date, with 0 trips if it has none there; null
    is a value. For each date and dimension the differences add up to the day's trips minus the mean. The trips are
    read once, into counts by date and all dimensions.
    """
    counts = (e.where(F.col("date").between(F.lit(first), F.lit(last))).groupBy("date", *dimensions)
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    scores = volume_zscores(counts.groupBy("date").agg(F.sum("n").alias("trip_count")), first, last, threshold)
    # At most one date for each day of the range.
    flagged = [row["date"] for row in scores.where("is_anomaly").select("date").collect()]
    cells = counts.select("date", "n", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])).alias("c"))
    per_day = cells.groupBy("date", "c.dimension", "c.value").agg(F.sum("n").alias("n"))
    on_flagged = F.when(F.col("date").isin(flagged), F.struct("date", "n"))
    values = per_day.groupBy("dimension", "value").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(on_flagged)).alias("by_date"))
    dates = F.array(*[F.lit(d) for d in flagged]).cast("array<date>")
    every = values.select("dimension", "value", "total", "by_date", F.explode(dates).alias("date"))
    found = every.withColumns({
        "trip_count": F.coalesce(F.try_element_at("by_date", F.col("date")), F.lit(0).cast("long")),
        "mean_count": F.col("total") / F.lit(float((last - first).days + 1))})
    return found.select("date", "dimension", "value", "trip_count", "mean_count",
                        (F.col("trip_count") - F.col("mean_count")).alias("difference"))


def zone_day_counts(e: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trips per pickup zone and date of a range, for pairs with trips."""
    return (e.where(F.col("date").between(F.lit(first), F.lit(last)))
            .groupBy("pickup_location", "date").agg(F.count(F.lit(1)).alias("trip_count")))


def zone_day_spikes(e: DataFrame, first: dt.date, last: dt.date, k: float = 3.0) -> DataFrame:
    """Pickup zone and date pairs whose trips exceed the zone's daily mean + k population sd."""
    return spikes_of_counts(zone_day_counts(e, first, last), first, last, k)


def spikes_of_counts(counts: DataFrame, first: dt.date, last: dt.date, k: float = 3.0) -> DataFrame:
    """The rows of ``counts`` (pickup_location, date, trip_count) above the zone's daily mean + k population sd.

    Days without trips count as 0 in the zone's statistics; they come from
    the range length, so only zone-days with trips are ever materialised.
    """
    n_days = (last - first).days + 1
    counts = counts.checkpoint()
    per_zone = counts.groupBy("pickup_location").agg(
        F.sum("trip_count").alias("_s"), F.sum(F.col("trip_count") * F.col("trip_count")).alias("_ss"))
    mean = F.col("_s") / F.lit(float(n_days))
    var = F.greatest(F.col("_ss") / F.lit(float(n_days)) - mean * mean, F.lit(0.0))
    stats = per_zone.select("pickup_location", mean.alias("zone_mean"), F.sqrt(var).alias("zone_sd"))
    out = counts.join(_small(stats), "pickup_location", "inner")
    flagged = out.where((F.col("zone_sd") > 0) &
                        (F.col("trip_count") > F.col("zone_mean") + F.lit(k) * F.col("zone_sd")))
    return flagged.select("pickup_location", "date", "trip_count", "zone_mean", "zone_sd")


def wait_outliers(e: DataFrame, k: float = 3.0, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Per pickup borough and period: wait mean, population sd, mean + k sd and waits strictly above it."""
    rows = e.where(F.col("request_to_pickup").isNotNull() & F.col("time_of_day").isin(list(periods)))
    keys = ["Pickup_Borough", "time_of_day"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("request_to_pickup").alias("mean_wait"),
        F.stddev_pop("request_to_pickup").alias("sd_wait"),
    ).withColumn("threshold", F.col("mean_wait") + F.lit(k) * F.col("sd_wait"))
    stats = _small(stats)
    above = _join_groups(rows, stats.select(*keys, "threshold"), keys, "inner")
    outliers = above.where(F.col("request_to_pickup") > F.col("threshold")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("outlier_count"))
    out = _join_groups(stats, outliers, keys, "left")
    return out.select(*keys, "trip_count", "mean_wait", "sd_wait", "threshold",
                      F.coalesce("outlier_count", F.lit(0).cast("long")).alias("outlier_count"))


TRIP_MEASURES = ("trip_length", "request_to_pickup", "driver_total_pay", "rideshare_profit")


def trip_scores(e: DataFrame, keys: Sequence[str] = ("Pickup_Borough", "time_of_day"),
                measures: Sequence[str] = TRIP_MEASURES, accuracy: int = 10000) -> DataFrame:
    """Every trip scored by robust z-scores of its measures against its group.

    For each measure the group's median and median absolute deviation (both
    approximate, from mergeable quantile sketches) give
    ``|x - median| / (1.4826 * MAD)``; ``anomaly_score`` is the largest of them
    (null when no measure can be scored). Groups are borough and period, null
    values included. Where a group's values do not spread, the median deviation
    over all trips stands in.
    """
    keys = list(keys)
    med = _small(e.groupBy(*keys).agg(*[F.percentile_approx(m, 0.5, accuracy).alias(f"{m}__med") for m in measures]))
    with_med = _join_groups(e, med, keys, "left")
    # The deviations of each group and, in the same pass, those of all trips.
    found = with_med.groupingSets([[F.col(k) for k in keys], []], *keys).agg(F.grouping_id().alias("_set"), *[
        F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}__med")), 0.5, accuracy).alias(f"{m}__mad")
        for m in measures]).checkpoint()
    whole = found.where("_set > 0").first()
    scored = _join_groups(with_med, _small(found.where("_set = 0").drop("_set")), keys, "left")
    zs: list[Column] = []
    for m in measures:
        own, every = F.col(f"{m}__mad"), F.lit(whole[f"{m}__mad"] if whole else None).cast("double")
        scale = F.when(own > 0, own).when(every > 0, every) * F.lit(1.4826)
        zs.append((F.abs(F.col(m) - F.col(f"{m}__med")) / scale).alias(f"{m}_score"))
    out = scored.select(*e.columns, *zs)
    names = [f"{m}_score" for m in measures]
    return out.withColumn("anomaly_score", F.greatest(*[F.col(n) for n in names]))
