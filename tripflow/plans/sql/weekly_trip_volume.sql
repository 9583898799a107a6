-- Trips per ISO week, keyed by the week's Monday, and business.
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, business, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched_trips WHERE date IS NOT NULL GROUP BY ALL
