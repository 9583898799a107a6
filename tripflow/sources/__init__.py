"""Table loading, the CSV report sink, object-store options and the CSV line ingest."""
from tripflow.sources.tables import (
    load_trip_files,
    load_trips,
    load_zones,
    read_table,
    read_trips_csv,
    read_zones_csv,
    type_trips,
    zone_lookup,
)

__all__ = [
    "load_trip_files",
    "load_trips",
    "load_zones",
    "read_table",
    "read_trips_csv",
    "read_zones_csv",
    "type_trips",
    "zone_lookup",
]
