SELECT CAST(dayofmonth(date) AS INTEGER) AS day,
       CASE WHEN count(request_to_pickup) > 0
            THEN CAST(sum(CAST(request_to_pickup AS DECIMAL(18,2))) AS DOUBLE) / count(request_to_pickup) END
         AS average_waiting_time
FROM enriched_trips WHERE month(date) = 1 GROUP BY 1 ORDER BY 1
