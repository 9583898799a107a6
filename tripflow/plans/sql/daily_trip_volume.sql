SELECT date, business, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched_trips WHERE date IS NOT NULL GROUP BY ALL
