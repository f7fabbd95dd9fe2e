-- Tables that carry both object_id and object_type_id.
SELECT table_name, string_agg(column_name, ',' ORDER BY column_name) AS columns
FROM information_schema.columns
WHERE column_name IN ('object_id', 'object_type_id')
GROUP BY table_name HAVING count(DISTINCT column_name) = 2 ORDER BY table_name
