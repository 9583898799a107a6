WITH c AS (
  SELECT Dropoff_Borough, CAST(month(date) AS INTEGER) AS Month, CAST(count(*) AS BIGINT) AS trip_count
  FROM enriched_trips WHERE month(date) BETWEEN 1 AND 5 GROUP BY ALL)
SELECT Dropoff_Borough, Month, trip_count FROM c
QUALIFY row_number() OVER (PARTITION BY Month ORDER BY trip_count DESC, Dropoff_Borough ASC NULLS LAST) <= 5
