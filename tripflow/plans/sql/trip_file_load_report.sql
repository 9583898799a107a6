WITH l AS (SELECT * FROM trip_file_lines),
t AS (SELECT file_name, date FROM ingest_trip_files_rows),
m AS (SELECT DISTINCT file_name, CAST(regexp_extract(file_name, 'trips_\d{4}-(\d{1,2})', 1) AS INTEGER) AS file_month
      FROM trip_files),
c AS (
  SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE kind = 'accepted') AS accepted_rows,
         count(*) FILTER (WHERE kind = 'rejected') AS rejected_rows,
         count(*) FILTER (WHERE kind IN ('blank', 'header')) AS skipped_lines
  FROM l GROUP BY 1),
d AS (
  SELECT t.file_name, count(*) FILTER (WHERE t.date IS NOT NULL AND month(t.date) < m.file_month) AS late_rows,
         count(*) FILTER (WHERE t.date IS NULL) AS null_date_rows
  FROM t JOIN m ON t.file_name = m.file_name GROUP BY 1)
SELECT c.file_name, m.file_month, CAST(c.line_count AS BIGINT) AS line_count,
       CAST(c.accepted_rows AS BIGINT) AS accepted_rows, CAST(c.rejected_rows AS BIGINT) AS rejected_rows,
       CAST(c.skipped_lines AS BIGINT) AS skipped_lines, CAST(coalesce(d.late_rows, 0) AS BIGINT) AS late_rows,
       CAST(coalesce(d.null_date_rows, 0) AS BIGINT) AS null_date_rows
FROM c JOIN m ON c.file_name = m.file_name LEFT JOIN d ON d.file_name = c.file_name
