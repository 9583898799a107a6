SELECT Pickup_Borough, Dropoff_Borough, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(CAST(driver_total_pay AS DECIMAL(18,2))) AS DOUBLE) AS total_driver_pay,
       CAST(sum(CAST(rideshare_profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit,
       CASE WHEN count(trip_length) > 0
            THEN CAST(sum(CAST(trip_length AS DECIMAL(18,2))) AS DOUBLE) / count(trip_length) END AS avg_trip_length
FROM enriched_trips GROUP BY ALL
