SELECT business, pickup_location, dropoff_location, date, time_of_day, trip_length, request_to_pickup,
       driver_total_pay, rideshare_profit, CAST(count(*) AS BIGINT) AS copies
FROM trips GROUP BY ALL HAVING count(*) > 1
