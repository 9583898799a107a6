WITH e AS (SELECT *, CAST(month(date) AS INTEGER) AS Month FROM enriched_trips)
SELECT concat_ws(',', CASE WHEN grouping(business) = 0 THEN 'business' END, CASE WHEN grouping(Month) = 0 THEN 'Month' END,
                 CASE WHEN grouping(Pickup_Borough) = 0 THEN 'Pickup_Borough' END,
                 CASE WHEN grouping(time_of_day) = 0 THEN 'time_of_day' END) AS level,
       business, Month, Pickup_Borough, time_of_day, count(*) AS trip_count,
       CAST(sum(CAST(driver_total_pay AS DECIMAL(18,2))) AS DOUBLE) AS driver_earnings,
       CAST(sum(CAST(rideshare_profit AS DECIMAL(18,2))) AS DOUBLE) AS platform_profits,
       CAST(sum(CAST(request_to_pickup AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(request_to_pickup), 0) AS avg_wait,
       CAST(sum(CAST(trip_length AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(trip_length), 0) AS avg_trip_length
FROM e GROUP BY CUBE (business, Month, Pickup_Borough, time_of_day)
