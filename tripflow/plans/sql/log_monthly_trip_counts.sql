SELECT business, CAST(month(date) AS INTEGER) AS Month, CAST(count(*) AS BIGINT) AS trip_count,
       business || '-' || CAST(month(date) AS VARCHAR) AS business_month,
       log10(count(*)) AS log_trip_count
FROM enriched_trips WHERE month(date) BETWEEN 1 AND 5 GROUP BY business, month(date)
