-- Recent readings at or below the last-expired cutoff; unbilled ones make it unsafe.
WITH c AS (
  SELECT coalesce(max(reading_id), 0) AS cutoff_id FROM reading
  WHERE date_imported < TIMESTAMP '2024-01-01 00:00:00'
), covered AS (
  SELECT r.* FROM reading r, c
  WHERE r.reading_id <= c.cutoff_id AND r.date_imported >= TIMESTAMP '2024-01-01 00:00:00'
)
SELECT c.cutoff_id,
       (SELECT count(*) FROM covered v WHERE NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = v.guid)) AS recent_below,
       (SELECT count(*) FROM covered) AS recent_below_any,
       CASE WHEN (SELECT count(*) FROM covered v WHERE NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = v.guid)) = 0
            THEN 'SAFE' ELSE 'DANGER' END AS safety_status
FROM c
