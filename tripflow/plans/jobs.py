"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the ``trips``, ``zones`` and ``trip_files`` Parquet tables.
Jobs that write (reports, ingest tables, streams) put their output in a new
folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tripflow.operators import graph
from tripflow.plans import pay_comparison, reports
from tripflow.plans.context import enriched, new_work_dir
from tripflow.schema import MAIN_MONTHS, PERIODS
from tripflow.sources.reports import read_report, write_report
from tripflow.sources.tables import load_trips, load_zones, read_table

# ---------------------------------------------------------------- loading


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records with the nine columns bound by name and typed leniently."""
    return load_trips(spark, data_dir)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as delivered, all text."""
    return load_zones(spark, data_dir)


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips with zone attributes at both ends; unmatched trips dropped."""
    return enriched(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with uniform labels and zone ids, each once; trips without a known zone go to a quarantine beside them."""
    from tripflow.operators.cleaning import read_clean_trips, write_clean_trips

    folder = new_work_dir(spark, "clean_trips")
    write_clean_trips(read_table(spark, data_dir, "trips"), load_zones(spark, data_dir), folder)
    return read_clean_trips(spark, folder)


def enriched_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enriched_trip_count(enriched(spark, data_dir))


def preview_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(enriched(spark, data_dir))


# ---------------------------------------------------------------- monthly reports


def _saved(spark: SparkSession, report: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Write a report as one headed CSV file in a new folder and read it back with its types."""
    path = new_work_dir(spark, name)
    write_report(report, path, order)
    return read_report(spark, path, report.schema)


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, reports.monthly_trip_counts(enriched(spark, data_dir)), "monthly_trip_counts", ["Month", "business"])


MONTHLY_TRIP_COUNTS_SCHEMA = StructType([
    StructField("business", StringType()),
    StructField("Month", IntegerType()),
    StructField("trip_count", LongType()),
])


def monthly_trip_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly counts as one headed CSV file in a new folder and read it back typed."""
    path = new_work_dir(spark, "monthly_trip_counts_report")
    write_report(reports.monthly_trip_counts(enriched(spark, data_dir)), path, ["Month", "business"])
    return read_report(spark, path, MONTHLY_TRIP_COUNTS_SCHEMA)


def monthly_platform_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, reports.monthly_platform_profit(enriched(spark, data_dir)), "monthly_platform_profit", ["business_month"])


def monthly_platform_profit_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_platform_profit(enriched(spark, data_dir), float32=True)


def monthly_driver_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, reports.monthly_driver_earnings(enriched(spark, data_dir)), "monthly_driver_earnings", ["business_month"])


def log_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.log_trip_counts(enriched(spark, data_dir))


def log_platform_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.log_platform_profit(enriched(spark, data_dir))


def log_driver_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.log_driver_earnings(enriched(spark, data_dir))


def monthly_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_business_summary(enriched(spark, data_dir))


def daily_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trip_volume(enriched(spark, data_dir))


def weekly_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_trip_volume(enriched(spark, data_dir))


def trips_per_local_day(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    """Enriched trips per calendar day in the city's time zone, from the raw date seconds."""
    from tripflow.operators.enrich import enrich_trips
    from tripflow.functions.parsing import epoch_seconds, local_date
    from tripflow.sources.tables import read_table, type_trips

    raw = read_table(spark, data_dir, "trips")
    raw = raw.withColumn("local_date", local_date(epoch_seconds(F.col("date")), tz))
    typed = type_trips(raw, keep=("local_date",))
    e = enrich_trips(typed, load_zones(spark, data_dir))
    return (e.where(F.col("local_date").isNotNull()).groupBy("local_date")
            .agg(F.count(F.lit(1)).alias("trip_count")))


# ---------------------------------------------------------------- rankings and routes


def top_pickup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pickup_boroughs(enriched(spark, data_dir))


def top_dropoff_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_dropoff_boroughs(enriched(spark, data_dir))


def top_earning_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_earning_routes(enriched(spark, data_dir))


def top_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_zone_routes(enriched(spark, data_dir))


def borough_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_route_summary(enriched(spark, data_dir))


def zone_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_route_counts(enriched(spark, data_dir))


def busiest_pickup_zones_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_pickup_zones_by_month(enriched(spark, data_dir))


def business_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_share_by_borough(enriched(spark, data_dir))


def service_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_zone_flows(enriched(spark, data_dir))


def corridor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.corridor_trips(enriched(spark, data_dir))


def corridor_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.corridor_trip_count(enriched(spark, data_dir))


# ---------------------------------------------------------------- periods and waits


def avg_pay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_pay_by_time_of_day(enriched(spark, data_dir))


def avg_trip_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_trip_length_by_time_of_day(enriched(spark, data_dir))


def earning_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earning_per_mile(enriched(spark, data_dir))


def time_of_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_of_day_summary(enriched(spark, data_dir))


def low_volume_borough_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_volume_borough_periods(enriched(spark, data_dir))


def evening_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_trips_by_borough(enriched(spark, data_dir), "evening")


def period_trips_by_borough(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    """Trips per pickup borough in one period of the day, or in each of the four."""
    return reports.period_trips_by_borough(enriched(spark, data_dir), *([period] if period else PERIODS))


def borough_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_period_counts(enriched(spark, data_dir))


def wait_by_borough_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wait_by_borough_and_period(enriched(spark, data_dir))


def daily_avg_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, reports.daily_avg_wait(enriched(spark, data_dir)), "daily_avg_wait", ["day"])


def daily_avg_wait_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_avg_wait_all_months(enriched(spark, data_dir))


# ---------------------------------------------------------------- zone graph


def _graph(spark: SparkSession, data_dir: str) -> graph.ZoneGraph:
    return graph.zone_graph(enriched(spark, data_dir), load_zones(spark, data_dir))


def zone_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_vertices(load_zones(spark, data_dir))


def zone_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).edges


def zone_graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.triplets(_graph(spark, data_dir))


def same_area_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.same_area_edges(_graph(spark, data_dir))


def zone_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips over three zones in which vehicles can circulate with passengers, and how many full rounds there are."""
    from tripflow.operators.round_trips import round_trips

    return round_trips(zone_route_counts(spark, data_dir).toDF("src", "dst", "trips"))


def same_area_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.same_area_edges(_graph(spark, data_dir)).agg(F.count(F.lit(1)).alias("edge_count"))


def zone_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees(_graph(spark, data_dir))


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph.pagerank(g.vertices.select("id"), g.edges)


def top_pagerank_zones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return zone_pagerank(spark, data_dir).orderBy(F.desc("pagerank"), F.asc("id")).limit(k)


def pagerank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank per month 1 to 5 over that month's edges, every vertex in every month."""
    e = enriched(spark, data_dir)
    zones = load_zones(spark, data_dir)
    months = F.array(*[F.lit(m) for m in MAIN_MONTHS])
    vertex_ids = graph.graph_vertices(zones).select(F.explode(months).alias("Month"), "id")
    m = F.month("date")
    edges = e.where(m.isin(list(MAIN_MONTHS))).select(
        m.alias("Month"), F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst"))
    return graph.pagerank(vertex_ids, edges, keys=["Month"])


# ---------------------------------------------------------------- data quality


def trip_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.quality import field_quality
    from tripflow.sources.tables import read_table

    return field_quality(read_table(spark, data_dir, "trips"), load_zones(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.quality import duplicate_rows
    from tripflow.sources.tables import read_table

    return duplicate_rows(read_table(spark, data_dir, "trips"))


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.quality import unmatched_locations
    from tripflow.sources.tables import read_table

    return unmatched_locations(read_table(spark, data_dir, "trips"), load_zones(spark, data_dir))


def zone_lookup_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.quality import zone_lookup_problems

    return zone_lookup_problems(load_zones(spark, data_dir))


# ---------------------------------------------------------------- delivered CSV files


def ingest_trip_files(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the delivered files into ``target_dir`` and return its trips table.

    The folder gets the typed trips, the quarantine and the load log. Files that it holds already are
    skipped, so a rerun adds nothing. Without a folder a new one is used.
    """
    from tripflow.sources.tables import load_trip_files
    from tripflow.sources.trip_files import ingest, read_ingested_trips

    root = target_dir or new_work_dir(spark, "ingest_trip_files")
    ingest(load_trip_files(spark, data_dir), f"{root}/trips", f"{root}/quarantine", f"{root}/load_log")
    return read_ingested_trips(spark, f"{root}/trips", f"{root}/load_log")


def trip_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the ingest rejects, with their field counts."""
    from tripflow.sources.tables import load_trip_files
    from tripflow.sources.trip_files import classify_lines, rejected_lines

    return rejected_lines(classify_lines(load_trip_files(spark, data_dir)))


def trip_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: line counts by class, late and undated rows."""
    from tripflow.sources.tables import load_trip_files
    from tripflow.sources.trip_files import classify_lines, load_report

    return load_report(classify_lines(load_trip_files(spark, data_dir)))


# ---------------------------------------------------------------- pay comparisons


def earnings_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each business's driver earnings changed from month to month: volume, pay on the same routes, or routes."""
    return pay_comparison.earnings_change_breakdown(enriched(spark, data_dir))


def like_for_like_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the two businesses pay drivers for like trips, per month."""
    return pay_comparison.like_for_like_pay(enriched(spark, data_dir))


# ---------------------------------------------------------------- anomalies

MAIN_SPAN = (dt.date(2023, 1, 1), dt.date(2023, 5, 31))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.anomalies import daily_volume_zscores

    return daily_volume_zscores(enriched(spark, data_dir), *MAIN_SPAN, threshold=3.0)


def zone_day_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.anomalies import zone_day_spikes

    return zone_day_spikes(enriched(spark, data_dir), *MAIN_SPAN, k=3.0)


def volume_anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which businesses, boroughs and periods the surplus or shortfall of each abnormal day came from."""
    from tripflow.operators.anomalies import volume_breakdown

    return volume_breakdown(enriched(spark, data_dir), *MAIN_SPAN, threshold=3.0)


def wait_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.anomalies import wait_outliers

    return wait_outliers(enriched(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.anomalies import trip_scores

    return trip_scores(enriched(spark, data_dir))


# ---------------------------------------------------------------- approximate answers


def approx_distinct_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.approximate import distinct_routes_per_month

    return distinct_routes_per_month(enriched(spark, data_dir))


def approx_wait_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.approximate import wait_quantiles_by_borough

    return wait_quantiles_by_borough(enriched(spark, data_dir))


def approx_median_pay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.approximate import median_pay_by_period

    return median_pay_by_period(enriched(spark, data_dir))


def approx_top_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.approximate import heavy_routes

    return heavy_routes(enriched(spark, data_dir), share=0.01)


def sampled_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators.approximate import sampled_monthly_counts

    return sampled_monthly_counts(enriched(spark, data_dir), fraction=0.01)


# ---------------------------------------------------------------- cube, drift, areas and report versions


def trip_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report measures at every level of business, month, pickup borough and period."""
    return reports.trip_metrics_cube(enriched(spark, data_dir))


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each trip column's values shift from one month to the next, to notice a changed source."""
    from tripflow.operators.drift import monthly_drift as drift

    return drift(enriched(spark, data_dir), new_work_dir(spark, "monthly_drift"))


def travel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped into areas that keep most trips inside, to compare with the official boroughs."""
    from tripflow.operators.communities import communities

    g = _graph(spark, data_dir)
    areas, quality = communities(g.vertices, g.edges, new_work_dir(spark, "travel_areas"))
    return areas.select("id", "area", F.lit(quality).alias("quality"))


def restated_monthly_reports(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Every version of the monthly reports; ``history`` is the table of earlier runs, else a new one."""
    from tripflow.plans.report_history import add_report_versions, report_versions
    from tripflow.sources.tables import load_trip_files

    history = history or f"{new_work_dir(spark, 'restated_monthly_reports')}/history"
    add_report_versions(load_trip_files(spark, data_dir), load_zones(spark, data_dir), history)
    return report_versions(spark, history)


# ---------------------------------------------------------------- models


def wait_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators import models

    return models.wait_time_model(enriched(spark, data_dir))


def pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators import models

    return models.pay_model(enriched(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripflow.operators import models

    return models.daily_volume_forecast(enriched(spark, data_dir))


# ---------------------------------------------------------------- saved reports and storage

# The saved reports: name, builder over the business-date rollup, and the order of rows in the file.
SAVED_REPORTS = (
    ("monthly_trip_counts", reports.monthly_trip_counts_from_rollup, ["Month", "business"]),
    ("monthly_platform_profit", reports.monthly_platform_profit_from_rollup, ["business_month"]),
    ("monthly_driver_earnings", reports.monthly_driver_earnings_from_rollup, ["business_month"]),
    ("daily_avg_wait", reports.daily_avg_wait_from_rollup, ["day"]),
    ("log_monthly_trip_counts", reports.log_trip_counts_from_rollup, ["Month", "business"]),
    ("log_platform_profit", reports.log_platform_profit_from_rollup, ["business_month"]),
    ("log_driver_earnings", reports.log_driver_earnings_from_rollup, ["business_month"]),
    ("daily_avg_wait_all_months", reports.daily_avg_wait_all_months_from_rollup, ["date"]),
)


def write_all_reports(spark: SparkSession, enriched_trips: DataFrame, out_dir: str,
                      storage_options: dict[str, str] | None = None) -> DataFrame:
    """Write every saved report to ``out_dir/<name>`` and return (report, path, row_count) per report.

    The enriched trips are read once, into the business-date rollup written to
    ``out_dir/daily_business_rollup``; every report is an aggregate of that
    table, which holds one row per business and date whatever the trip count.
    """
    opts = storage_options or {}
    root = out_dir.rstrip("/")
    reports.daily_business_rollup(enriched_trips).write.options(**opts).parquet(f"{root}/daily_business_rollup")
    rollup = spark.read.options(**opts).parquet(f"{root}/daily_business_rollup")
    summaries = []
    for name, build, order in SAVED_REPORTS:
        path = f"{root}/{name}"
        write_report(build(rollup), path, order, **opts)
        written = spark.read.options(header=True, **opts).csv(path)
        summaries.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "row_count"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and enrich the trips once, roll them up by business and date, and write every saved report."""
    return write_all_reports(spark, enriched(spark, data_dir), f"{new_work_dir(spark, 'run_all_reports')}/reports")


def object_store_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables and write and reread a report with object-store settings taken from the environment.

    With an S3-compatible endpoint in the environment the options route the
    same calls to it; ``data_dir`` and the output folder would then be
    ``s3a://`` URIs. Without one, the calls run against the given paths.
    """
    from tripflow.operators.enrich import enrich_trips
    from tripflow.sources.object_store import s3a_options
    from tripflow.sources.tables import type_trips, zone_lookup

    opts = s3a_options()
    root = data_dir.rstrip("/")
    trips = type_trips(spark.read.options(**opts).parquet(f"{root}/trips.parquet"))
    zones = zone_lookup(spark.read.options(**opts).parquet(f"{root}/zones.parquet"))
    path = new_work_dir(spark, "object_store_io")
    write_report(reports.monthly_trip_counts(enrich_trips(trips, zones)), path, ["Month", "business"], **opts)
    return read_report(spark, path, MONTHLY_TRIP_COUNTS_SCHEMA, **opts)
