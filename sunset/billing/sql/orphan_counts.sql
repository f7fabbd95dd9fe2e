-- Emails and notes owned as an account by a contact that does not exist.
SELECT 'orphaned_emails' AS record_type, count(*) AS count FROM email e
WHERE e.object_type_id = 1 AND NOT EXISTS (SELECT 1 FROM contact c WHERE c.contact_id = e.object_id)
UNION ALL
SELECT 'orphaned_notes', count(*) FROM note n
WHERE n.object_type_id = 1 AND NOT EXISTS (SELECT 1 FROM contact c WHERE c.contact_id = n.object_id)
