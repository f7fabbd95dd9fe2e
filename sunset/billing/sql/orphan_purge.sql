-- Emails and notes owned as an account by a missing contact.
SELECT 'email' AS table_name, (SELECT count(*) FROM email) AS rows_before,
  (SELECT count(*) FROM email e WHERE e.object_type_id = 1 AND e.object_id NOT IN (SELECT contact_id FROM contact)) AS rows_deleted,
  (SELECT count(*) FROM email) - (SELECT count(*) FROM email e WHERE e.object_type_id = 1 AND e.object_id NOT IN (SELECT contact_id FROM contact)) AS rows_after
UNION ALL
SELECT 'note', (SELECT count(*) FROM note),
  (SELECT count(*) FROM note n WHERE n.object_type_id = 1 AND n.object_id NOT IN (SELECT contact_id FROM contact)),
  (SELECT count(*) FROM note) - (SELECT count(*) FROM note n WHERE n.object_type_id = 1 AND n.object_id NOT IN (SELECT contact_id FROM contact))
