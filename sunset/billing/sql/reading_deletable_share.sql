-- Old readings unbilled by guid, and their share of all readings.
WITH d AS (
  SELECT count(*) AS deletable FROM reading r
  WHERE r.date_imported < TIMESTAMP '2024-01-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)
), t AS (SELECT count(*) AS total FROM reading)
SELECT deletable, total,
       CASE WHEN total = 0 THEN NULL ELSE round(deletable * 100.0 / total, 2) END AS pct
FROM d, t
