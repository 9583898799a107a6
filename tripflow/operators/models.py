"""Learned models over enriched trips: wait and pay regressions and a daily volume forecast.

The regressions are Spark ML pipelines (string indexing with an extra level
for unseen or null labels, one-hot encoding, mean imputation with a missing
flag, linear least squares). Training is a distributed pass that aggregates
the normal equations, so its cost grows with the rows but its state only
with the number of features. Rows are split by date: January to April
train, May tests. The training rows, cut to the model's columns, are
persisted (memory, spilling to disk) for the few passes of the fit and
released afterwards; a lost executor's share is recomputed from the scan.

The forecast fits, per business, a linear trend and a day-of-week effect
to the daily counts with built-in aggregates (``regr_slope``,
``regr_intercept``, grouped means); the daily series is bounded by the
calendar, whatever the number of trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_SPAN = (dt.date(2023, 1, 1), dt.date(2023, 4, 30))
TEST_SPAN = (dt.date(2023, 5, 1), dt.date(2023, 5, 31))


def _features(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Calendar features plus a 0/1 missing flag for each numeric feature."""
    out = df.withColumn("day_of_week", F.dayofweek("date").cast("string"))
    for c in numeric:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
    return out


def regression_pipeline(label: str, categorical: Sequence[str], numeric: Sequence[str],
                        reg_param: float = 1e-3) -> Pipeline:
    """Index and one-hot encode ``categorical``, impute ``numeric`` and fit a linear model of ``label``."""
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    imputed = [f"{c}__imp" for c in numeric]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
    ]
    if numeric:
        stages.append(Imputer(inputCols=list(numeric), outputCols=imputed, strategy="mean"))
    stages.append(VectorAssembler(inputCols=vec + imputed + [f"{c}_missing" for c in numeric],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                                   regParam=reg_param, solver="normal"))
    return Pipeline(stages=stages)


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = df.where(F.col("date").between(F.lit(TRAIN_SPAN[0]), F.lit(TRAIN_SPAN[1])))
    test = df.where(F.col("date").between(F.lit(TEST_SPAN[0]), F.lit(TEST_SPAN[1])))
    return train, test


def _fit(pipeline: Pipeline, train: DataFrame, label: str) -> tuple[PipelineModel, int, float | None]:
    """Fit ``pipeline`` on persisted training rows; also return their count and mean label."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(train)
        rows, mean_label = train.agg(F.count(F.lit(1)), F.avg(label)).first()
    finally:
        train.unpersist()
    return model, rows, mean_label


def wait_time_model(e: DataFrame) -> DataFrame:
    """Held-out error of a linear model of the wait, against predicting the mean training wait."""
    label = "request_to_pickup"
    numeric = ["trip_length"]
    categorical = ["pickup_location", "dropoff_location", "Pickup_Borough", "time_of_day", "business", "day_of_week"]
    rows = (_features(e.where(F.col(label).isNotNull()), numeric)
            .select("date", F.col(label).cast("double").alias(label), *categorical, *numeric,
                    *[f"{c}_missing" for c in numeric]))
    train, test = _split(rows)
    model, train_rows, mean_wait = _fit(regression_pipeline(label, categorical, numeric), train, label)
    baseline = F.lit(mean_wait).cast("double")
    return model.transform(test).agg(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - baseline, 2))).alias("rmse_baseline"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse_model"),
    )


def pay_model(e: DataFrame) -> DataFrame:
    """Held-out R squared of a linear model of driver pay from length, wait, period and zones."""
    label = "driver_total_pay"
    numeric = ["trip_length", "request_to_pickup"]
    categorical = ["time_of_day", "Pickup_Borough", "Dropoff_Borough", "Pickup_service_zone",
                   "Dropoff_service_zone", "business"]
    rows = (_features(e.where(F.col(label).isNotNull()), numeric)
            .select("date", label, *categorical, *numeric, *[f"{c}_missing" for c in numeric]))
    train, test = _split(rows)
    model, train_rows, _ = _fit(regression_pipeline(label, categorical, numeric), train, label)
    # One pass over the held-out rows: the total sum of squares comes from the
    # label's variance (n * var_pop), so no separate pass for the test mean.
    y = F.col(label).cast("double")
    fit = model.transform(test).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(F.pow(y - F.col("prediction"), 2)).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    return fit.select(F.lit(train_rows).cast("long").alias("train_rows"), "test_rows",
                      (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


def canonical_business(business) -> F.Column:
    """Business names with case and surrounding blanks ignored (``uber``, ``UBER`` and ``Uber`` agree)."""
    return F.initcap(F.lower(F.trim(business)))


def daily_volume_forecast(e: DataFrame, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 5, 31),
                          horizon_days: int = 28) -> DataFrame:
    """Daily trips per business for the ``horizon_days`` after the data ends: linear trend plus day-of-week effect.

    The trend is fitted to the days from ``first`` to ``last``. Trips after ``last``, such as the first
    records of a month not delivered yet, only move the start of the forecast.

    Returns business, date, forecast_trip_count and a 95% band from the
    residual spread of the fitted span (lower_trip_count, upper_trip_count).
    """
    if horizon_days < 1 or last < first:
        raise ValueError("need horizon_days >= 1 and first <= last")
    b = canonical_business(F.col("business"))
    delivered = (e.where((F.col("date") >= F.lit(first)) & b.isNotNull())
                 .groupBy(b.alias("business"), "date").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    end = max(last, delivered.agg(F.max("date")).first()[0] or last)
    counts = delivered.where(F.col("date") <= F.lit(last))
    businesses = counts.select("business").distinct()
    # Every business gets every date of the span (days without trips count 0),
    # generated per business row: the span bounds it, not the trips.
    grid = businesses.select("business", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    t = F.datediff(F.col("date"), F.lit(first)).cast("double")
    daily = (grid.join(counts, ["business", "date"], "left")
             .select("business", "date", t.alias("t"), F.dayofweek("date").alias("dow"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n")))
    trend = daily.groupBy("business").agg(F.regr_slope("n", "t").alias("slope"),
                                          F.regr_intercept("n", "t").alias("intercept"))
    fitted = daily.join(trend, "business").withColumn(
        "resid", F.col("n") - (F.col("intercept") + F.col("slope") * F.col("t")))
    season = fitted.groupBy("business", "dow").agg(F.avg("resid").alias("dow_effect"))
    spread = (fitted.join(season, ["business", "dow"])
              .groupBy("business").agg(F.stddev_pop(F.col("resid") - F.col("dow_effect")).alias("sd")))
    future = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon_days)))
    ahead = (businesses.select("business", F.explode(future).alias("date"))
             .withColumn("t", F.datediff(F.col("date"), F.lit(first)).cast("double"))
             .withColumn("dow", F.dayofweek("date")))
    out = ahead.join(trend, "business").join(season, ["business", "dow"], "left").join(spread, "business")
    point = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce(F.col("dow_effect"), F.lit(0.0))
    band = F.lit(1.96) * F.coalesce(F.col("sd"), F.lit(0.0))
    return out.select(
        "business", "date",
        F.greatest(point, F.lit(0.0)).alias("forecast_trip_count"),
        F.greatest(point - band, F.lit(0.0)).alias("lower_trip_count"),
        (point + band).alias("upper_trip_count"),
    )
