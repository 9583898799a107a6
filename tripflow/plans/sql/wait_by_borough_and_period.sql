SELECT Pickup_Borough, time_of_day, CAST(count(*) AS BIGINT) AS trip_count,
       CASE WHEN count(request_to_pickup) > 0
            THEN CAST(sum(CAST(request_to_pickup AS DECIMAL(18,2))) AS DOUBLE) / count(request_to_pickup) END
         AS average_waiting_time
FROM enriched_trips WHERE time_of_day IN ('morning', 'afternoon', 'evening', 'night') GROUP BY ALL
