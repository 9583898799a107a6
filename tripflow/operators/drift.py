"""How far the values of each trip column shift from one month to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.schema import MAIN_MONTHS, NUMBER_COLUMNS

DRIFT_TEXTS = ("business", "pickup_location", "dropoff_location", "time_of_day")


def value_counts(e: DataFrame, path: str, months: Sequence[int]) -> DataFrame:
    """How often each value of each column occurs in each month (``m1``, ``m2``, ...), from one scan of the trips.

    Values are written in order, in ranges numbered by ``part``. Null numbers are left out.
    """
    texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in DRIFT_TEXTS]
    numbers = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).alias("number")) for c in NUMBER_COLUMNS]
    month = F.month("date")
    cells = (e.where(month.isin(list(months))).select(month.alias("Month"), F.explode(F.array(*texts, *numbers)).alias("x"))
             .select("Month", "x.*").where(F.col("column_name").isin(list(DRIFT_TEXTS)) | F.col("number").isNotNull()))
    counts = cells.groupBy("column_name", "text", "number").agg(*[F.count_if(F.col("Month") == m).alias(f"m{m}") for m in months])
    (counts.repartitionByRange("column_name", "number", "text").withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    return e.sparkSession.read.parquet(path)


def monthly_drift(e: DataFrame, path: str, months: Sequence[int] = MAIN_MONTHS) -> DataFrame:
    """``(Month, column_name, drift)`` for each month but the first, compared with the one before.

    For text it is half the sum of the differences between the values' shares, for numbers the largest gap between
    the cumulative shares. 0 means equal shares and 1 no overlap; null that a month has no values. Cumulative counts
    run within ranges of values, from the totals of the ranges before, so no column is sorted in one task.
    """
    names = [f"m{m}" for m in months]
    counts = value_counts(e, path, months)
    totals = counts.groupBy("column_name", "part").agg(*[F.sum(n).alias(n) for n in names])
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    totals = totals.select("column_name", "part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"before_{n}") for n in names],
                           *[F.sum(n).over(whole).alias(f"all_{n}") for n in names])
    within = Window.partitionBy("column_name", "part").orderBy("number", "text")
    rows = counts.join(totals, ["column_name", "part"]).select(
        "column_name", *[F.try_divide(n, f"all_{n}").alias(n) for n in names],
        *[F.try_divide(F.col(f"before_{n}") + F.sum(n).over(within), F.col(f"all_{n}")).alias(f"up_to_{n}") for n in names])
    is_number = F.first("column_name").isin(list(NUMBER_COLUMNS))
    gaps = rows.groupBy("column_name").agg(*[
        F.when(is_number, F.max(F.abs(F.col(f"up_to_{b}") - F.col(f"up_to_{a}"))))
        .otherwise(F.sum(F.abs(F.col(b) - F.col(a))) / 2).alias(b) for a, b in zip(names, names[1:], strict=False)])
    # Columns without any value in these months have rows too.
    spark = e.sparkSession
    wanted = spark.createDataFrame([(c,) for c in (*DRIFT_TEXTS, *NUMBER_COLUMNS)], "column_name string")
    months_of = F.array(*[F.struct(F.lit(m).alias("Month"), F.col(f"m{m}").alias("drift")) for m in months[1:]])
    return (wanted.join(gaps, "column_name", "left").select("column_name", F.explode(months_of).alias("x"))
            .select("x.Month", "column_name", "x.drift"))
