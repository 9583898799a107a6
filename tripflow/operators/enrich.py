"""Attach the zone lookup to both ends of every trip.

The lookup is a small dimension. It is broadcast only after a check
of its row count, so every trip-level row stays in its scan partition and no
trip is shuffled for the joins; above the bound the joins fall back to
shuffled joins, where adaptive execution splits hot zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schema import TRIP_COLUMNS, ZONE_ATTRIBUTES

# Largest lookup (in rows) that is broadcast to every task; a zone row is about 100 bytes.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; ``df`` should be a stored table, as it is read for the count."""
    return df.count() <= max_rows


def prefixed_zones(zones: DataFrame, prefix: str) -> DataFrame:
    """Lookup columns renamed for one end of the trip: ``<prefix>_LocationID``, ``<prefix>_Borough``, ..."""
    return zones.select(
        F.col("LocationID").alias(f"{prefix}_LocationID"),
        *[F.col(a).alias(f"{prefix}_{a}") for a in ZONE_ATTRIBUTES],
    )


def attach_zone(trips: DataFrame, zones: DataFrame, key: str, prefix: str, broadcast: bool = True) -> DataFrame:
    """Inner equi-join of ``trips[key]`` with the lookup id, exactly as text.

    Null or unknown keys drop the trip; a lookup id on two lines doubles it.
    """
    side = prefixed_zones(zones, prefix)
    if broadcast:
        side = F.broadcast(side)
    joined = trips.join(side, trips[key] == side[f"{prefix}_LocationID"], "inner")
    return joined.drop(f"{prefix}_LocationID")


def enrich_trips(trips: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Typed trips with the Pickup_* and Dropoff_* attributes of their two zones.

    ``broadcast=None`` decides by a count of the lookup rows.
    """
    if broadcast is None:
        broadcast = fits_broadcast(zones)
    out = attach_zone(trips, zones, "pickup_location", "Pickup", broadcast)
    out = attach_zone(out, zones, "dropoff_location", "Dropoff", broadcast)
    extra = [c for c in trips.columns if c not in TRIP_COLUMNS]
    attrs = [f"{p}_{a}" for p in ("Pickup", "Dropoff") for a in ZONE_ATTRIBUTES]
    return out.select(*TRIP_COLUMNS, *extra, *attrs)
