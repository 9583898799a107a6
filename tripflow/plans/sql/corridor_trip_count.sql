SELECT CAST(count(*) AS BIGINT) AS trip_count FROM enriched_trips
WHERE Pickup_Borough = 'Brooklyn' AND Dropoff_Borough = 'Staten Island'
