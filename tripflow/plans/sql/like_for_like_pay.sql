WITH t AS (SELECT month(date) AS m, * FROM enriched_trips
           WHERE month(date) <= 5 AND driver_total_pay IS NOT NULL
             AND time_of_day IN ('morning', 'afternoon', 'evening', 'night')),
u AS (SELECT m, pickup_location, dropoff_location, time_of_day, avg(driver_total_pay) AS pay
      FROM t WHERE business = 'Uber' GROUP BY ALL)
SELECT CAST(m AS INTEGER) AS Month, CAST(count(*) AS BIGINT) AS matched_trips,
       avg(t.driver_total_pay) AS lyft_pay, avg(u.pay) AS uber_pay
FROM t JOIN u USING (m, pickup_location, dropoff_location, time_of_day) WHERE business = 'Lyft' GROUP BY m
