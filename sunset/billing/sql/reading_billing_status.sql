-- First 100 old readings with their billing status, one row per matching usage row.
SELECT r.reading_id, r.reading_date,
       CASE WHEN u.sm_usage_id IS NOT NULL THEN 'USED_FOR_BILLING' ELSE 'SAFE_TO_DELETE' END AS billing_status,
       u.sm_usage_id
FROM reading r LEFT JOIN sm_usage u ON u.reading_id = r.reading_id
WHERE r.reading_date < TIMESTAMP '2024-01-01 00:00:00'
ORDER BY r.reading_id, u.sm_usage_id NULLS FIRST
LIMIT 100
