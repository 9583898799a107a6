-- Every delivered line with its class, its fields and its file's header names.
WITH c AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS clean
  FROM trip_files),
h AS (SELECT file_name, clean AS header, string_split(clean, ',') AS names FROM c WHERE line_no = 1)
SELECT c.file_name, c.line_no, c.line, string_split(c.clean, ',') AS fields, h.names,
       CAST(len(string_split(c.clean, ',')) AS INTEGER) AS field_count, CAST(len(h.names) AS INTEGER) AS expected_count,
       CASE WHEN c.line_no = 1 OR c.clean = h.header THEN 'header'
            WHEN regexp_matches(c.clean, '^\s*$') THEN 'blank'
            WHEN len(string_split(c.clean, ',')) <> len(h.names) THEN 'rejected'
            ELSE 'accepted' END AS kind
FROM c JOIN h ON c.file_name = h.file_name
