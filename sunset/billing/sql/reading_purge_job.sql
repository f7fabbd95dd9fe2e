-- Readings deleted by the reading purge, with the cutoff that bounds them.
WITH k AS (SELECT r.reading_id FROM reading r WHERE r.date_imported < TIMESTAMP '2024-01-01'
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.reading_id = r.reading_id))
SELECT 'reading' AS table_name, (SELECT coalesce(max(reading_id), 0) FROM reading WHERE date_imported < TIMESTAMP '2024-01-01') AS cutoff_id,
  (SELECT count(*) FROM reading) AS rows_before, (SELECT count(*) FROM k) AS rows_deleted,
  (SELECT count(*) FROM reading) - (SELECT count(*) FROM k) AS rows_after
