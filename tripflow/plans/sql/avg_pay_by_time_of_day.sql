WITH a AS (
  SELECT time_of_day,
         CASE WHEN count(driver_total_pay) > 0
              THEN CAST(sum(CAST(driver_total_pay AS DECIMAL(18,2))) AS DOUBLE) / count(driver_total_pay) END AS m
  FROM enriched_trips GROUP BY 1)
SELECT p.time_of_day, a.m AS average_drive_total_pay
FROM periods p LEFT JOIN a ON p.time_of_day = a.time_of_day
ORDER BY average_drive_total_pay DESC NULLS LAST, p.time_of_day
