"""Loading and typing of the trip records and the zone lookup.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``trips`` with the nine trip fields as text, ``zones`` with the lookup and
``trip_files`` with the raw lines of delivered CSV files. The same typing
applies to CSV input read with a header and no schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.parsing import epoch_seconds, lenient_number, utc_date
from tripflow.schema import NUMBER_COLUMNS, TEXT_COLUMNS, TRIP_COLUMNS, ZONE_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _require(df: DataFrame, names, what: str) -> None:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; found {df.columns}")


def type_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind the nine trip columns by name and type them leniently.

    Text columns are copied unchanged; ``date`` (Unix seconds as text, a
    fraction allowed) becomes the UTC calendar day; the four numbers become
    doubles. Unparsable values become null; rows are never dropped and extra
    columns are not carried over unless named in ``keep``. A missing column
    is an error.
    """
    _require(raw, TRIP_COLUMNS, "trip records")
    cols = []
    for name in TRIP_COLUMNS:
        c = F.col(f"`{name}`").cast("string")
        if name in TEXT_COLUMNS:
            cols.append(c.alias(name))
        elif name in NUMBER_COLUMNS:
            cols.append(lenient_number(c).alias(name))
        else:
            cols.append(utc_date(epoch_seconds(c)).alias(name))
    return raw.select(*cols, *[F.col(f"`{k}`") for k in keep])


def zone_lookup(raw: DataFrame) -> DataFrame:
    """The four lookup columns as text, rows and values unchanged (``N/A`` is a value)."""
    _require(raw, ZONE_COLUMNS, "zone lookup")
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in ZONE_COLUMNS])


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of a data folder."""
    return type_trips(read_table(spark, data_dir, "trips"))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup of a data folder."""
    return zone_lookup(read_table(spark, data_dir, "zones"))


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV lines of a data folder: file_name, line_no, line, received_at."""
    return read_table(spark, data_dir, "trip_files").select("file_name", "line_no", "line", "received_at")


def read_trips_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Typed trips from CSV files with a header; columns are bound by header name."""
    raw = spark.read.options(header=True, inferSchema=False, **options).csv(path)
    return type_trips(raw)


def read_zones_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Zone lookup from CSV files with a header, every value as text."""
    raw = spark.read.options(header=True, inferSchema=False, **options).csv(path)
    return zone_lookup(raw)
