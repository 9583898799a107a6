"""The report sink writes one sorted, headed CSV file and refuses an existing folder."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("business", StringType()), StructField("Month", IntegerType()),
                     StructField("trip_count", LongType())])


def test_all_reports_come_from_one_rollup(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from tests.conftest import normalize
    from tripflow.plans import jobs, reports
    from tripflow.plans.context import enriched

    e = enriched(spark, small_dir)
    out = os.path.join(scratch_dir, "reports")
    summary = {r["report"]: r["row_count"] for r in jobs.write_all_reports(spark, e, out).collect()}
    rollup = spark.read.parquet(os.path.join(out, "daily_business_rollup"))
    assert rollup.count() == rollup.select("business", "date").distinct().count()
    assert rollup.agg(F.sum("trip_count")).first()[0] == e.count()
    direct = {"monthly_trip_counts": reports.monthly_trip_counts, "daily_avg_wait": reports.daily_avg_wait,
              "monthly_driver_earnings": reports.monthly_driver_earnings,
              "daily_avg_wait_all_months": reports.daily_avg_wait_all_months}
    for name, build in direct.items():
        expected = build(e)
        written = spark.read.options(header=True, inferSchema=True).csv(os.path.join(out, name))
        assert summary[name] == expected.count()
        assert written.columns == expected.columns
        assert normalize(written.collect()) == normalize(
            expected.select(*[F.col(c).cast(t) for c, t in written.dtypes]).collect())
