WITH ids AS (SELECT DISTINCT LocationID FROM zones),
e AS (
  SELECT 'pickup' AS end_name, pickup_location AS location FROM trips
  WHERE pickup_location IS NULL OR pickup_location NOT IN (SELECT LocationID FROM ids)
  UNION ALL
  SELECT 'dropoff', dropoff_location FROM trips
  WHERE dropoff_location IS NULL OR dropoff_location NOT IN (SELECT LocationID FROM ids))
SELECT end_name, location, CAST(count(*) AS BIGINT) AS trip_count FROM e GROUP BY ALL
