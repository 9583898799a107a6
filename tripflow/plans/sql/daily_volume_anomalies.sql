WITH d AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY)),
c AS (SELECT date, count(*) AS n FROM enriched_trips
      WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31' GROUP BY 1),
x AS (SELECT d.date, CAST(coalesce(c.n, 0) AS BIGINT) AS trip_count FROM d LEFT JOIN c ON c.date = d.date),
s AS (SELECT avg(trip_count) AS mean_count, stddev_pop(trip_count) AS sd_count FROM x)
SELECT x.date, x.trip_count, s.mean_count, s.sd_count,
       CASE WHEN s.sd_count > 0 THEN (x.trip_count - s.mean_count) / s.sd_count END AS z_score,
       coalesce(abs(CASE WHEN s.sd_count > 0 THEN (x.trip_count - s.mean_count) / s.sd_count END) >= 3, false)
         AS is_anomaly
FROM x CROSS JOIN s
