SELECT Pickup_Borough, Dropoff_Borough, Pickup_Zone FROM enriched_trips
WHERE Pickup_Borough = 'Brooklyn' AND Dropoff_Borough = 'Staten Island'
