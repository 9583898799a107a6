WITH c AS (
  SELECT Pickup_Borough, business, CAST(count(*) AS BIGINT) AS trip_count FROM enriched_trips GROUP BY ALL)
SELECT Pickup_Borough, business, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY Pickup_Borough) AS share
FROM c
