WITH d AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY)),
c AS (SELECT pickup_location, date, count(*) AS n FROM enriched_trips
      WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31' GROUP BY ALL),
z AS (SELECT DISTINCT pickup_location FROM c),
g AS (SELECT z.pickup_location, d.date, CAST(coalesce(c.n, 0) AS BIGINT) AS trip_count
      FROM z CROSS JOIN d LEFT JOIN c ON c.pickup_location = z.pickup_location AND c.date = d.date),
s AS (SELECT pickup_location, avg(trip_count) AS zone_mean, stddev_pop(trip_count) AS zone_sd FROM g GROUP BY 1)
SELECT g.pickup_location, g.date, g.trip_count, s.zone_mean, s.zone_sd
FROM g JOIN s ON s.pickup_location = g.pickup_location
WHERE s.zone_sd > 0 AND g.trip_count > s.zone_mean + 3 * s.zone_sd
