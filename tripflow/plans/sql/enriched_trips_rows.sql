SELECT * FROM enriched_trips
