WITH ids AS (SELECT DISTINCT LocationID AS id FROM zones),
o AS (SELECT pickup_location AS id, count(*) AS n FROM enriched_trips GROUP BY 1),
i AS (SELECT dropoff_location AS id, count(*) AS n FROM enriched_trips GROUP BY 1),
s AS (SELECT pickup_location AS id, count(*) AS n FROM enriched_trips WHERE pickup_location = dropoff_location GROUP BY 1)
SELECT ids.id, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree, CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(s.n, 0) AS BIGINT) AS self_loops
FROM ids LEFT JOIN o ON o.id = ids.id LEFT JOIN i ON i.id = ids.id LEFT JOIN s ON s.id = ids.id
