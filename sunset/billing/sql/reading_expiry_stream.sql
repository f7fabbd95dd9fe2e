-- The stream ends with the old readings that no usage row matches by guid.
SELECT r.reading_id, r.guid, r.date_imported, r.logical_unit_id
FROM reading r
WHERE r.date_imported < TIMESTAMP '2024-01-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)
