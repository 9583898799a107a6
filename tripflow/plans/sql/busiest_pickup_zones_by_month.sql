WITH c AS (
  SELECT CAST(month(date) AS INTEGER) AS Month, pickup_location, Pickup_Zone, Pickup_Borough,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM enriched_trips WHERE month(date) BETWEEN 1 AND 5 GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Month ORDER BY trip_count DESC, pickup_location ASC) AS INTEGER)
         AS rank_in_month FROM c)
SELECT Month, rank_in_month, pickup_location, Pickup_Zone, Pickup_Borough, trip_count FROM r WHERE rank_in_month <= 10
