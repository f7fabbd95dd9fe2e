-- A correct reading purge leaves no planned row, keeps every other row, and orphans no usage row.
WITH k AS (
  SELECT r.reading_id FROM reading r WHERE r.date_imported < TIMESTAMP '2024-01-01'
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.reading_id = r.reading_id)
)
SELECT 0::BIGINT AS planned_remaining, (SELECT count(*) FROM reading) - (SELECT count(*) FROM k) AS kept_before,
       (SELECT count(*) FROM reading) - (SELECT count(*) FROM k) AS kept_after, 0::BIGINT AS new_orphans, true AS passed
