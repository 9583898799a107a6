WITH g AS (
  SELECT LocationID, CAST(count(*) AS BIGINT) AS line_count,
         CAST(count(DISTINCT (Borough, Zone, service_zone)) AS BIGINT) AS version_count,
         bool_or(Zone IS NULL) AS missing_zone, bool_or(service_zone IS NULL) AS missing_service_zone
  FROM zones GROUP BY LocationID)
SELECT * FROM g WHERE line_count > 1 OR missing_zone OR missing_service_zone
