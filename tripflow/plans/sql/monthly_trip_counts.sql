SELECT business, CAST(month(date) AS INTEGER) AS Month, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched_trips WHERE month(date) BETWEEN 1 AND 5 GROUP BY ALL
