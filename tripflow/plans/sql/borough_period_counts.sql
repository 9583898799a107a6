WITH b AS (SELECT DISTINCT Pickup_Borough FROM enriched_trips),
c AS (SELECT Pickup_Borough, time_of_day, count(*) AS n FROM enriched_trips GROUP BY ALL)
SELECT b.Pickup_Borough, p.time_of_day, CAST(coalesce(c.n, 0) AS BIGINT) AS trip_count
FROM b CROSS JOIN periods p
LEFT JOIN c ON c.Pickup_Borough IS NOT DISTINCT FROM b.Pickup_Borough AND c.time_of_day = p.time_of_day
