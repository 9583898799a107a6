WITH a AS (
  SELECT time_of_day, count(*) AS n,
         CASE WHEN count(driver_total_pay) > 0
              THEN CAST(sum(CAST(driver_total_pay AS DECIMAL(18,2))) AS DOUBLE) / count(driver_total_pay) END AS pay,
         CASE WHEN count(trip_length) > 0
              THEN CAST(sum(CAST(trip_length AS DECIMAL(18,2))) AS DOUBLE) / count(trip_length) END AS len
  FROM enriched_trips GROUP BY 1)
SELECT p.time_of_day, CAST(coalesce(a.n, 0) AS BIGINT) AS trip_count,
       a.pay AS average_drive_total_pay, a.len AS average_trip_length,
       CASE WHEN a.len <> 0 THEN a.pay / a.len END AS average_earning_per_mile
FROM periods p LEFT JOIN a ON p.time_of_day = a.time_of_day
