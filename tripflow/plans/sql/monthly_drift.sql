WITH e AS (SELECT *, CAST(month(date) AS INTEGER) AS m FROM enriched_trips WHERE month(date) BETWEEN 1 AND 5),
t AS (SELECT m, unnest(['business', 'pickup_location', 'dropoff_location', 'time_of_day']) AS c,
             unnest([business, pickup_location, dropoff_location, time_of_day]) AS v FROM e),
x AS (SELECT m, unnest(['trip_length', 'request_to_pickup', 'driver_total_pay', 'rideshare_profit']) AS c,
             unnest([trip_length, request_to_pickup, driver_total_pay, rideshare_profit]) AS v FROM e),
grid AS (SELECT unnest([2, 3, 4, 5]) AS m),
t_share AS (SELECT c, v, m, count(*) / sum(count(*)) OVER (PARTITION BY c, m) AS s FROM t GROUP BY c, v, m),
t_size AS (SELECT c, m, count(*) AS n FROM t GROUP BY ALL),
t_drift AS (
  SELECT g.m, k.c, sum(abs(coalesce(b.s, 0) - coalesce(a.s, 0))) / 2 AS drift
  FROM grid g CROSS JOIN (SELECT DISTINCT c, v FROM t) k
  LEFT JOIN t_share a ON a.c = k.c AND a.v IS NOT DISTINCT FROM k.v AND a.m = g.m - 1
  LEFT JOIN t_share b ON b.c = k.c AND b.v IS NOT DISTINCT FROM k.v AND b.m = g.m GROUP BY g.m, k.c),
x_count AS (SELECT c, v, m, count(*) AS n FROM x WHERE v IS NOT NULL GROUP BY ALL),
x_up_to AS (
  SELECT k.c, k.v, g.m, sum(coalesce(n, 0)) OVER (PARTITION BY k.c, g.m ORDER BY k.v) / nullif(sum(coalesce(n, 0)) OVER (PARTITION BY k.c, g.m), 0) AS s
  FROM (SELECT DISTINCT c, v FROM x_count) k CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS m) g
  LEFT JOIN x_count USING (c, v, m)),
x_drift AS (SELECT b.m, b.c, max(abs(b.s - a.s)) AS drift FROM x_up_to b JOIN x_up_to a ON a.c = b.c AND a.v = b.v AND a.m = b.m - 1 GROUP BY ALL)
SELECT g.m AS Month, n.c AS column_name, CASE WHEN n.kind = 'x' THEN x.drift WHEN p.n > 0 AND q.n > 0 THEN t.drift END AS drift
FROM grid g
CROSS JOIN (SELECT unnest(['business', 'pickup_location', 'dropoff_location', 'time_of_day', 'trip_length', 'request_to_pickup', 'driver_total_pay', 'rideshare_profit']) AS c,
                   unnest(['t', 't', 't', 't', 'x', 'x', 'x', 'x']) AS kind) n
LEFT JOIN t_drift t ON t.m = g.m AND t.c = n.c
LEFT JOIN x_drift x ON x.m = g.m AND x.c = n.c
LEFT JOIN t_size p ON p.c = n.c AND p.m = g.m
LEFT JOIN t_size q ON q.c = n.c AND q.m = g.m - 1
