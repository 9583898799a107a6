"""Monthly reports in versions: what each delivered trip file added, kept over many runs.

Late trips change months that were reported before. The history table holds one row of sums for each delivered
file, business and month. Versions are running totals over the files in the order received, so they come out the
same however the files were spread over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.aggregates import partial_sums, stored_sum
from tripflow.operators.enrich import enrich_trips
from tripflow.sources.trip_files import (
    accepted_trips,
    append_rows,
    classify_lines,
    commit_load,
    new_load_id,
    read_committed,
)

HISTORY_SCHEMA = """file_name string, received_at timestamp_ntz, business string, Month int, added_trips long,
    profit_exact decimal(38,10), profit_rest double, pay_exact decimal(38,10), pay_rest double"""


def add_report_versions(lines: DataFrame, zones: DataFrame, history: str) -> None:
    """Add what the files in ``lines`` bring to the history table at ``history``; files counted before are skipped.

    Each run writes under an id of its own and counts once its marker is written, so a run that stopped leaves
    nothing behind. A file without trips is kept with 0 added ones.
    """
    spark = lines.sparkSession
    counted = read_committed(spark, history, HISTORY_SCHEMA, history).select("file_name").distinct()
    new = lines.join(counted, "file_name", "left_anti")
    if new.isEmpty():
        return
    files = new.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    trips = enrich_trips(accepted_trips(classify_lines(new)), zones).where("date is not null")
    added = trips.groupBy("file_name", "business", F.month("date").alias("Month")).agg(
        F.count(F.lit(1)).alias("added_trips"), *partial_sums(F.col("rideshare_profit"), "profit"),
        *partial_sums(F.col("driver_total_pay"), "pay"))
    rows = files.join(added, "file_name", "left").withColumns({
        "added_trips": F.coalesce("added_trips", F.lit(0).cast("long")),
        "profit_exact": F.col("profit_exact").cast("decimal(38,10)"), "pay_exact": F.col("pay_exact").cast("decimal(38,10)")})
    load_id = new_load_id()
    append_rows(rows, history, load_id)
    commit_load(spark, history, load_id)


def report_versions(spark: SparkSession, history: str) -> DataFrame:
    """Every version of the monthly reports: the totals over a file and all files received before it."""
    rows = read_committed(spark, history, HISTORY_SCHEMA, history).where("added_trips > 0")
    files = Window.partitionBy("business", "Month").orderBy("received_at", "file_name")
    sums = {c: F.sum(c).over(files) for c in ("profit_exact", "profit_rest", "pay_exact", "pay_rest")}
    return (rows.withColumns({"version": F.row_number().over(files), "trip_count": F.sum("added_trips").over(files), **sums})
            .select("file_name", "business", "Month", "version", "added_trips", "trip_count",
                    stored_sum("profit").alias("platform_profits"), stored_sum("pay").alias("driver_earnings")))
