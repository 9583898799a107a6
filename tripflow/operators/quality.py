"""Data-quality checks on the raw trip records and the zone lookup.

Each check is one pass over the raw rows with conditional counts, so the
profile of every column costs a single scan; only the search for repeated rows
reads them twice, to shuffle few of them. Lookup membership uses the
distinct lookup ids, broadcast after a bounded size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parsing import epoch_seconds, lenient_number
from tripflow.operators.enrich import fits_broadcast
from tripflow.schema import BUSINESSES, NUMBER_COLUMNS, PERIODS, TRIP_COLUMNS

# Parts that rows are dealt into by value. Spark writes up to this many straight to disk, without keeping rows in memory.
ROW_PARTS = 200
# Words of 64 bits, and so the most rows, in the bitmap of repeated hashes, whatever the number of trips.
# A fuller bitmap only lets more rows through to the exact comparison.
BITMAP_WORDS = 1 << 18


def _zone_ids(zones: DataFrame, name: str) -> DataFrame:
    ids = zones.select(F.col("LocationID").alias(name)).distinct()
    return F.broadcast(ids) if fits_broadcast(ids) else ids


def _with_membership(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw trips with boolean flags telling whether each location names a lookup id."""
    out = raw
    for end in ("pickup_location", "dropoff_location"):
        flag = f"_{end}_known"
        ids = _zone_ids(zones, f"_{end}_id").withColumn(flag, F.lit(True))
        out = out.join(ids, out[end] == ids[f"_{end}_id"], "left").drop(f"_{end}_id")
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def field_quality(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Per trip column: rows, nulls and non-null values unusable for their type or allowed set."""
    df = _with_membership(raw.select(*TRIP_COLUMNS), zones)
    invalid = {
        "business": ~F.col("business").isin(list(BUSINESSES)),
        "time_of_day": ~F.col("time_of_day").isin(list(PERIODS)),
        "date": epoch_seconds(F.col("date")).isNull(),
        "pickup_location": ~F.col("_pickup_location_known"),
        "dropoff_location": ~F.col("_dropoff_location_known"),
    }
    for c in NUMBER_COLUMNS:
        invalid[c] = lenient_number(F.col(c)).isNull()
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in TRIP_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & invalid[c]).alias(f"{c}__invalid"))
    wide = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                 F.col(f"{c}__invalid").alias("invalid_count"))
        for c in TRIP_COLUMNS])).alias("c")
    return wide.select("row_count", cells).select("c.column_name", "row_count", "c.null_count", "c.invalid_count")


def rows_that_may_repeat(raw: DataFrame, columns=TRIP_COLUMNS) -> DataFrame:
    """``columns`` of all rows that occur more than once, and of few others.

    Only hashes of the rows are shuffled. Those that repeat are marked in a bitmap, which is broadcast.
    """
    hashed = raw.select(*columns, F.xxhash64(*columns).alias("_hash"))
    word = F.shiftright("_hash", 6).bitwiseAND(BITMAP_WORDS - 1)
    bit = F.col("_hash").bitwiseAND(63).cast("int")
    repeated = hashed.select("_hash").repartition(ROW_PARTS, "_hash").groupBy("_hash").count().where("count > 1")
    bitmap = (repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
              .checkpoint())
    return hashed.join(F.broadcast(bitmap), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).select(*columns)


def duplicate_rows(raw: DataFrame, columns=TRIP_COLUMNS) -> DataFrame:
    """Distinct raw rows that occur more than once, with their number of copies (nulls compare equal).

    Rows are compared in full, but most occur once and are left out before the shuffle. Counting before it could
    fill the memory of the scanning tasks with nearly every row they read, if many rows occur in two files. All
    copies of a row are dealt to one part and counted there.
    """
    some = rows_that_may_repeat(raw, columns)
    return some.repartition(ROW_PARTS, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def unmatched_locations(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per trip end and raw location text that name no lookup id (null included)."""
    df = _with_membership(raw.select("pickup_location", "dropoff_location"), zones)
    ends = F.explode(F.array(
        F.struct(F.lit("pickup").alias("end_name"), F.col("pickup_location").alias("location"),
                 F.col("_pickup_location_known").alias("known")),
        F.struct(F.lit("dropoff").alias("end_name"), F.col("dropoff_location").alias("location"),
                 F.col("_dropoff_location_known").alias("known")),
    )).alias("e")
    cells = df.select(ends).select("e.*").where(~F.col("known"))
    return cells.groupBy("end_name", "location").agg(F.count(F.lit(1)).alias("trip_count"))


def zone_lookup_problems(zones: DataFrame) -> DataFrame:
    """Lookup ids that repeat, carry conflicting attributes, or lack a zone name or service zone."""
    version = F.struct("Borough", "Zone", "service_zone")
    per_id = zones.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.to_json(version)).alias("version_count"),
        F.max(F.col("Zone").isNull()).alias("missing_zone"),
        F.max(F.col("service_zone").isNull()).alias("missing_service_zone"),
    )
    return per_id.where((F.col("line_count") > 1) | F.col("missing_zone") | F.col("missing_service_zone"))
