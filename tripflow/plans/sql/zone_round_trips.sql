WITH r AS (SELECT pickup_location AS a, dropoff_location AS b, count(*) AS n FROM enriched_trips
           WHERE pickup_location <> dropoff_location GROUP BY ALL)
SELECT x.a AS first_zone, x.b AS second_zone, y.b AS third_zone, CAST(least(x.n, y.n, z.n) AS BIGINT) AS loop_trips
FROM r x JOIN r y ON y.a = x.b JOIN r z ON z.a = y.b AND z.b = x.a
WHERE x.a < x.b AND x.a < y.b
