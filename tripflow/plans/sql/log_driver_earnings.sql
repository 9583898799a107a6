WITH d AS (
  SELECT business || CAST(month(date) AS VARCHAR) AS business_month,
         CAST(sum(CAST(driver_total_pay AS DECIMAL(18,2))) AS DOUBLE) AS driver_earnings
  FROM enriched_trips GROUP BY 1)
SELECT business_month, driver_earnings,
       CASE WHEN driver_earnings > 0 THEN log10(driver_earnings) END AS log_drivers_earnings
FROM d
