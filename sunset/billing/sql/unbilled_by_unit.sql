-- Per metering unit: readings, old readings, and old readings billed neither by guid nor by reading_id.
SELECT r.logical_unit_id,
       count(*) AS readings,
       count(*) FILTER (WHERE r.date_imported < TIMESTAMP '2024-01-01 00:00:00') AS old_readings,
       count(*) FILTER (WHERE r.date_imported < TIMESTAMP '2024-01-01 00:00:00'
           AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)
           AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.reading_id = r.reading_id)) AS old_unbilled,
       min(r.date_imported) AS oldest_import
FROM reading r GROUP BY r.logical_unit_id
