SELECT CAST(count(*) AS BIGINT) AS trip_count FROM enriched_trips
