SELECT Pickup_Borough, CAST(count(*) AS BIGINT) AS trip_count, 'evening' AS time_of_day
FROM enriched_trips WHERE time_of_day = 'evening' GROUP BY Pickup_Borough
