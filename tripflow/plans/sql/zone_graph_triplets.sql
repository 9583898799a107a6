SELECT s.LocationID AS src_id, s.Borough AS src_Borough, s.Zone AS src_Zone, s.service_zone AS src_service_zone,
       d.LocationID AS dst_id, d.Borough AS dst_Borough, d.Zone AS dst_Zone, d.service_zone AS dst_service_zone
FROM enriched_trips e
JOIN zones s ON e.pickup_location = s.LocationID
JOIN zones d ON e.dropoff_location = d.LocationID
