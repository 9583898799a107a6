SELECT CAST(count(*) AS BIGINT) AS edge_count
FROM enriched_trips e
JOIN zones s ON e.pickup_location = s.LocationID
JOIN zones d ON e.dropoff_location = d.LocationID
WHERE s.Borough = d.Borough AND s.service_zone = d.service_zone
