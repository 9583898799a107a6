SELECT pickup_location AS src, dropoff_location AS dst FROM enriched_trips
