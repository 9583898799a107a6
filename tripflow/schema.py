"""Column names and fixed label lists shared by the whole package."""

# The nine trip columns every analysis reads, in output order.
TRIP_COLUMNS = (
    "business",
    "pickup_location",
    "dropoff_location",
    "date",
    "time_of_day",
    "trip_length",
    "request_to_pickup",
    "driver_total_pay",
    "rideshare_profit",
)

# Trip columns copied unchanged as text.
TEXT_COLUMNS = ("business", "pickup_location", "dropoff_location", "time_of_day")

# Trip columns read as decimal numbers.
NUMBER_COLUMNS = ("trip_length", "request_to_pickup", "driver_total_pay", "rideshare_profit")

# Columns of the zone lookup.
ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")

# Zone attributes attached to each end of a trip.
ZONE_ATTRIBUTES = ("Borough", "Zone", "service_zone")

# The four periods of the day, matched exactly against time_of_day.
PERIODS = ("morning", "afternoon", "evening", "night")

# The two businesses of the data set, matched exactly against business.
BUSINESSES = ("Lyft", "Uber")

# Months of the main span (January to May) used by the monthly reports.
MAIN_MONTHS = (1, 2, 3, 4, 5)


def enriched_columns() -> list[str]:
    """Column order of enriched trips: the trip columns, then pickup and dropoff attributes."""
    cols = list(TRIP_COLUMNS)
    for prefix in ("Pickup", "Dropoff"):
        cols += [f"{prefix}_{a}" for a in ZONE_ATTRIBUTES]
    return cols
