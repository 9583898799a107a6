WITH ids AS (SELECT DISTINCT LocationID FROM zones),
t AS (
  SELECT trips.*,
         pickup_location IN (SELECT LocationID FROM ids) AS pk,
         dropoff_location IN (SELECT LocationID FROM ids) AS dk,
         TRY_CAST(trunc(TRY_CAST(trim(date) AS DECIMAL(38,6))) AS BIGINT) AS s
  FROM trips),
a AS (
  SELECT count(*) AS row_count,
    count(*) FILTER (WHERE business IS NULL) AS business_n,
    count(*) FILTER (WHERE business IS NOT NULL AND business NOT IN ('Uber', 'Lyft')) AS business_i,
    count(*) FILTER (WHERE pickup_location IS NULL) AS pickup_location_n,
    count(*) FILTER (WHERE pickup_location IS NOT NULL AND NOT pk) AS pickup_location_i,
    count(*) FILTER (WHERE dropoff_location IS NULL) AS dropoff_location_n,
    count(*) FILTER (WHERE dropoff_location IS NOT NULL AND NOT dk) AS dropoff_location_i,
    count(*) FILTER (WHERE date IS NULL) AS date_n,
    count(*) FILTER (WHERE date IS NOT NULL AND (s IS NULL OR s NOT BETWEEN -62135596800 AND 253402300799)) AS date_i,
    count(*) FILTER (WHERE time_of_day IS NULL) AS time_of_day_n,
    count(*) FILTER (WHERE time_of_day IS NOT NULL
                     AND time_of_day NOT IN ('morning', 'afternoon', 'evening', 'night')) AS time_of_day_i,
    count(*) FILTER (WHERE trip_length IS NULL) AS trip_length_n,
    count(*) FILTER (WHERE trip_length IS NOT NULL AND TRY_CAST(trim(trip_length) AS DECIMAL(38,10)) IS NULL) AS trip_length_i,
    count(*) FILTER (WHERE request_to_pickup IS NULL) AS request_to_pickup_n,
    count(*) FILTER (WHERE request_to_pickup IS NOT NULL
                     AND TRY_CAST(trim(request_to_pickup) AS DECIMAL(38,10)) IS NULL) AS request_to_pickup_i,
    count(*) FILTER (WHERE driver_total_pay IS NULL) AS driver_total_pay_n,
    count(*) FILTER (WHERE driver_total_pay IS NOT NULL
                     AND TRY_CAST(trim(driver_total_pay) AS DECIMAL(38,10)) IS NULL) AS driver_total_pay_i,
    count(*) FILTER (WHERE rideshare_profit IS NULL) AS rideshare_profit_n,
    count(*) FILTER (WHERE rideshare_profit IS NOT NULL
                     AND TRY_CAST(trim(rideshare_profit) AS DECIMAL(38,10)) IS NULL) AS rideshare_profit_i
  FROM t)
SELECT column_name, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count,
       CAST(invalid_count AS BIGINT) AS invalid_count
FROM (
  SELECT 'business' AS column_name, row_count, business_n AS null_count, business_i AS invalid_count FROM a
  UNION ALL SELECT 'pickup_location', row_count, pickup_location_n, pickup_location_i FROM a
  UNION ALL SELECT 'dropoff_location', row_count, dropoff_location_n, dropoff_location_i FROM a
  UNION ALL SELECT 'date', row_count, date_n, date_i FROM a
  UNION ALL SELECT 'time_of_day', row_count, time_of_day_n, time_of_day_i FROM a
  UNION ALL SELECT 'trip_length', row_count, trip_length_n, trip_length_i FROM a
  UNION ALL SELECT 'request_to_pickup', row_count, request_to_pickup_n, request_to_pickup_i FROM a
  UNION ALL SELECT 'driver_total_pay', row_count, driver_total_pay_n, driver_total_pay_i FROM a
  UNION ALL SELECT 'rideshare_profit', row_count, rideshare_profit_n, rideshare_profit_i FROM a)
