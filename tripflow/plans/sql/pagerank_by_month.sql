-- PageRank per month 1 to 5 over that month's trips, every lookup id a vertex in every month.
WITH RECURSIVE
m AS (SELECT * FROM range(1, 6) t(Month)),
v AS (SELECT CAST(m.Month AS INTEGER) AS Month, z.id FROM m CROSS JOIN (SELECT DISTINCT LocationID AS id FROM zones) z),
c AS (SELECT CAST(month(date) AS INTEGER) AS Month, pickup_location AS src, dropoff_location AS dst, count(*) AS n
      FROM enriched_trips WHERE month(date) BETWEEN 1 AND 5 GROUP BY ALL),
w AS (SELECT Month, src, dst, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY Month, src) AS weight FROM c),
r(round, Month, id, delta) AS (
  SELECT 0, Month, id, CAST(0.17 AS DOUBLE) FROM v
  UNION ALL
  SELECT r.round + 1, r.Month, w.dst, CAST(0.83 AS DOUBLE) * sum(r.delta * w.weight)
  FROM r JOIN w ON w.src = r.id AND w.Month = r.Month
  WHERE r.delta > CAST(0.01 AS DOUBLE)
  GROUP BY r.round, r.Month, w.dst),
ranks AS (SELECT v.Month, v.id, sum(r.delta) AS rank FROM v JOIN r ON r.id = v.id AND r.Month = v.Month
          GROUP BY v.Month, v.id),
tot AS (SELECT Month, sum(rank) AS s, count(*) AS n FROM ranks GROUP BY Month)
SELECT ranks.Month, ranks.id, ranks.rank * tot.n / tot.s AS pagerank FROM ranks JOIN tot ON tot.Month = ranks.Month
