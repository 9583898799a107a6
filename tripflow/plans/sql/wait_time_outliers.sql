WITH r AS (SELECT * FROM enriched_trips WHERE request_to_pickup IS NOT NULL
           AND time_of_day IN ('morning', 'afternoon', 'evening', 'night')),
s AS (SELECT Pickup_Borough, time_of_day, CAST(count(*) AS BIGINT) AS trip_count,
             avg(request_to_pickup) AS mean_wait, stddev_pop(request_to_pickup) AS sd_wait,
             avg(request_to_pickup) + 3 * stddev_pop(request_to_pickup) AS threshold
      FROM r GROUP BY ALL)
SELECT s.Pickup_Borough, s.time_of_day, s.trip_count, s.mean_wait, s.sd_wait, s.threshold,
       CAST((SELECT count(*) FROM r WHERE r.Pickup_Borough = s.Pickup_Borough AND r.time_of_day = s.time_of_day
             AND r.request_to_pickup > s.threshold) AS BIGINT) AS outlier_count
FROM s
