-- Ranges of 10000 ids from 1 to the cutoff, with the readings the purge deletes in each.
WITH c AS (
  SELECT coalesce(max(reading_id), 0) AS cutoff FROM reading
  WHERE date_imported < TIMESTAMP '2024-01-01 00:00:00'
), k AS (
  SELECT r.reading_id FROM reading r
  WHERE r.date_imported < TIMESTAMP '2024-01-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.reading_id = r.reading_id)
), ranges AS (
  SELECT 1 + g * 10000 AS batch_start, least(1 + (g + 1) * 10000 - 1, c.cutoff) AS batch_end
  FROM c, range(0, CASE WHEN c.cutoff >= 1 THEN (c.cutoff - 1) // 10000 + 1 ELSE 0 END) t(g)
)
SELECT g.batch_start, g.batch_end,
       (SELECT count(*) FROM k WHERE k.reading_id BETWEEN g.batch_start AND g.batch_end) AS rows
FROM ranges g
