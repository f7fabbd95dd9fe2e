-- How readings connect to usage rows by reading_id.
SELECT 'reading_to_sm_usage' AS relationship_type,
       count(DISTINCT r.reading_id) AS readings, count(DISTINCT u.sm_usage_id) AS usage_records,
       min(r.reading_id) AS min_reading_id, max(r.reading_id) AS max_reading_id
FROM reading r JOIN sm_usage u ON u.reading_id = r.reading_id
UNION ALL
SELECT 'reading_without_usage', count(*), NULL, min(r.reading_id), max(r.reading_id)
FROM reading r WHERE NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.reading_id = r.reading_id)
