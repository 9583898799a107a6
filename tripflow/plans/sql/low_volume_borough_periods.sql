SELECT Pickup_Borough, CAST(count(*) AS BIGINT) AS trip_count, time_of_day
FROM enriched_trips WHERE time_of_day IN ('morning', 'afternoon', 'evening', 'night')
GROUP BY Pickup_Borough, time_of_day
HAVING count(*) > 0 AND count(*) < 1000
