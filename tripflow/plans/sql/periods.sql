-- The four periods of the day, the rows of every per-period report.
SELECT * FROM (VALUES ('morning'), ('afternoon'), ('evening'), ('night')) AS p(time_of_day)
