WITH t AS (SELECT * FROM enriched_trips WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'),
d AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY)),
x AS (SELECT d.date, count(t.date) AS n FROM d LEFT JOIN t ON t.date = d.date GROUP BY ALL),
f AS (SELECT date FROM x WHERE (SELECT stddev_pop(n) FROM x) > 0
      AND abs(n - (SELECT avg(n) FROM x)) / (SELECT stddev_pop(n) FROM x) >= 3),
v AS (SELECT date, 'business' AS dimension, business AS value FROM t
      UNION ALL SELECT date, 'Pickup_Borough', Pickup_Borough FROM t
      UNION ALL SELECT date, 'Dropoff_Borough', Dropoff_Borough FROM t
      UNION ALL SELECT date, 'time_of_day', time_of_day FROM t)
SELECT f.date, v.dimension, v.value, CAST(count(*) FILTER (v.date = f.date) AS BIGINT) AS trip_count,
       count(*) / 151 AS mean_count, count(*) FILTER (v.date = f.date) - count(*) / 151 AS difference
FROM f CROSS JOIN v GROUP BY ALL
