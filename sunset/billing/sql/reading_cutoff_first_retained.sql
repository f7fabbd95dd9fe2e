-- Lowest recent reading id, exclusive, and the readings below it.
WITH b AS (
  SELECT min(reading_id) FILTER (WHERE date_imported >= TIMESTAMP '2024-01-01 00:00:00') AS first_recent,
         max(reading_id) AS top, count(*) AS total
  FROM reading
), c AS (
  SELECT coalesce(first_recent, coalesce(top, 0) + 1) AS cutoff_id, first_recent IS NULL AS deletes_nothing, total
  FROM b
)
SELECT c.cutoff_id, false AS inclusive, TIMESTAMP '2024-01-01 00:00:00' AS cutoff_date,
       CASE WHEN c.deletes_nothing THEN 0 ELSE (SELECT count(*) FROM reading r WHERE r.reading_id < c.cutoff_id) END AS below,
       CASE WHEN c.total = 0 THEN NULL ELSE round(
         (CASE WHEN c.deletes_nothing THEN 0 ELSE (SELECT count(*) FROM reading r WHERE r.reading_id < c.cutoff_id) END)
         * 100.0 / c.total, 2) END AS pct_below,
       c.deletes_nothing
FROM c
