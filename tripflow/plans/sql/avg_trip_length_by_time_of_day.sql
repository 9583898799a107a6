WITH a AS (
  SELECT time_of_day,
         CASE WHEN count(trip_length) > 0
              THEN CAST(sum(CAST(trip_length AS DECIMAL(18,2))) AS DOUBLE) / count(trip_length) END AS m
  FROM enriched_trips GROUP BY 1)
SELECT p.time_of_day, a.m AS average_trip_length
FROM periods p LEFT JOIN a ON p.time_of_day = a.time_of_day
ORDER BY average_trip_length DESC NULLS LAST, p.time_of_day
