"""Small hand-made inputs with the edge cases the analyses must get right.

The zones, trips and delivered lines below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripflow.schema import TRIP_COLUMNS, ZONE_COLUMNS

ZONES = [
    ("1", "Brooklyn", "Alder", "Boro Zone"),
    ("2", "Brooklyn", "Birch", "Boro Zone"),
    ("3", "Staten Island", "Cedar", "Boro Zone"),
    ("4", "Manhattan", "Dogwood", "Yellow Zone"),
    ("5", "Unknown", None, None),
    ("6", "Queens", "Elm", "N/A"),
]

# Keys 99, 01 and a null pickup never match; "oops" is not a date; 1685577600 is in June.
TRIPS = [
    ("Uber", "1", "2", "1672531200", "morning", "2", "300", "10", "2.5"),
    ("Uber", "1", "2", "1672531200", "morning", "6", "500", "20", "1.5"),
    ("Lyft", "1", "3", "1672617600", "evening", "10", "200", "30", "-4"),
    ("Uber", "2", "2", "1675209600.0", "evening", None, "100", "12", "3"),
    ("Uber", "4", "1", "1685577600", "night", "0", "60", "8", "0"),
    ("Uber", "5", "5", "oops", "other", "1", "90", "n/a", "1"),
    ("Via", "3", "4", "1672617600", "morning", "4", None, "15", "2"),
    ("Uber", "99", "1", "1672531200", "morning", "1", "10", "5", "1"),
    ("Uber", "1", "01", "1672531200", "morning", "1", "10", "5", "1"),
    ("Uber", None, "1", "1672531200", "morning", "1", "10", "5", "1"),
]


def text_frame(spark: SparkSession, rows, columns) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.createDataFrame(rows, schema)


def zones_df(spark: SparkSession, rows=ZONES) -> DataFrame:
    return text_frame(spark, rows, ZONE_COLUMNS)


def raw_trips_df(spark: SparkSession, rows=TRIPS) -> DataFrame:
    return text_frame(spark, rows, TRIP_COLUMNS)
