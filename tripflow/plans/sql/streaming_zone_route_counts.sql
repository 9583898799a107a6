SELECT pickup_location, dropoff_location, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched_trips GROUP BY ALL
