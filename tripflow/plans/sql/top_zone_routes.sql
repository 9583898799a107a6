WITH c AS (
  SELECT Pickup_Zone, Dropoff_Zone,
         CAST(count(*) FILTER (WHERE business = 'Lyft') AS BIGINT) AS Lyft,
         CAST(count(*) FILTER (WHERE business = 'Uber') AS BIGINT) AS Uber
  FROM enriched_trips GROUP BY ALL)
SELECT Lyft, Uber, Lyft + Uber AS total_count, Pickup_Zone || ' to ' || Dropoff_Zone AS Route FROM c
ORDER BY total_count DESC, Pickup_Zone ASC NULLS LAST, Dropoff_Zone ASC NULLS LAST
LIMIT 10
