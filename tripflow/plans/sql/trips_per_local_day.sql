WITH raw AS (
  SELECT pickup_location, dropoff_location,
         TRY_CAST(trunc(TRY_CAST(trim(date) AS DECIMAL(38,6))) AS BIGINT) AS s
  FROM trips),
local AS (
  SELECT pickup_location, dropoff_location,
         CAST(timezone('America/New_York', to_timestamp(s)) AS DATE) AS local_date
  FROM raw WHERE s BETWEEN -62135596800 AND 253402300799)
SELECT l.local_date, CAST(count(*) AS BIGINT) AS trip_count
FROM local l
JOIN zones p ON l.pickup_location = p.LocationID
JOIN zones d ON l.dropoff_location = d.LocationID
WHERE l.local_date IS NOT NULL
GROUP BY 1
