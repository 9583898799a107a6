WITH RECURSIVE
v AS (SELECT DISTINCT LocationID AS id FROM zones),
c AS (SELECT pickup_location AS src, dropoff_location AS dst, count(*) AS n FROM enriched_trips GROUP BY ALL),
w AS (SELECT src, dst, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY src) AS weight FROM c),
r(round, id, delta) AS (
  SELECT 0, id, CAST(0.17 AS DOUBLE) FROM v
  UNION ALL
  SELECT r.round + 1, w.dst, CAST(0.83 AS DOUBLE) * sum(r.delta * w.weight)
  FROM r JOIN w ON w.src = r.id
  WHERE r.delta > CAST(0.01 AS DOUBLE)
  GROUP BY r.round, w.dst),
ranks AS (SELECT v.id, sum(r.delta) AS rank FROM v JOIN r ON r.id = v.id GROUP BY v.id),
pr AS (SELECT id, rank * (SELECT count(*) FROM v) / (SELECT sum(rank) FROM ranks) AS pagerank FROM ranks)
SELECT id, pagerank FROM pr ORDER BY pagerank DESC, id LIMIT 5
