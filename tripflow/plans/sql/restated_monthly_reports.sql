WITH i AS (
  SELECT i.file_name, i.business, CAST(month(i.date) AS INTEGER) AS Month, i.rideshare_profit, i.driver_total_pay
  FROM ingest_trip_files_rows i
  JOIN zones p ON i.pickup_location = p.LocationID JOIN zones d ON i.dropoff_location = d.LocationID
  WHERE i.date IS NOT NULL),
added AS (
  SELECT file_name, business, Month, count(*) AS added_trips, sum(CAST(rideshare_profit AS DECIMAL(18,2))) AS profit,
         sum(CAST(driver_total_pay AS DECIMAL(18,2))) AS pay FROM i GROUP BY ALL),
received AS (SELECT file_name, min(received_at) AS received_at FROM trip_files GROUP BY file_name)
SELECT file_name, business, Month, CAST(row_number() OVER w AS INTEGER) AS version, added_trips,
       CAST(sum(added_trips) OVER w AS BIGINT) AS trip_count,
       CAST(sum(profit) OVER w AS DOUBLE) AS platform_profits, CAST(sum(pay) OVER w AS DOUBLE) AS driver_earnings
FROM added JOIN received USING (file_name)
WINDOW w AS (PARTITION BY business, Month ORDER BY received_at, file_name)
