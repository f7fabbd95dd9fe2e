-- Rows depending on the accounts a purge would delete, per table and owner type.
WITH k AS (SELECT contact_id FROM (SELECT c.contact_id, max(t.to_date) AS last_move_out
  FROM contact c JOIN tenant t ON t.contact_id = c.contact_id
  WHERE t.to_date IS NOT NULL AND t.to_date <> TIMESTAMP '0001-01-01' AND t.to_date < TIMESTAMP '2019-01-01'
    AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.object_type_id = 1 AND i.object_id = c.contact_id AND i.invoice_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM journal_entry j WHERE j.object_type_id = 1 AND j.object_id = c.contact_id AND j.journal_entry_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM email e WHERE e.object_type_id = 1 AND e.object_id = c.contact_id AND e.email_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM note n WHERE n.object_type_id = 94 AND n.object_id = c.contact_id AND n.last_updated_on >= TIMESTAMP '2019-01-01')
  GROUP BY c.contact_id
  HAVING NOT EXISTS (SELECT 1 FROM tenant t2 WHERE t2.contact_id = c.contact_id
    AND (t2.to_date IS NULL OR t2.to_date = TIMESTAMP '0001-01-01' OR t2.to_date >= TIMESTAMP '2019-01-01'))) s)
SELECT 'tenant' AS table_name, CAST(NULL AS INTEGER) AS owner_type, (SELECT count(*) FROM tenant WHERE contact_id IN (SELECT contact_id FROM k)) AS dependent_rows
UNION ALL SELECT 'invoice', 1, (SELECT count(*) FROM invoice WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM k))
UNION ALL SELECT 'journal_entry', 1, (SELECT count(*) FROM journal_entry WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM k))
UNION ALL SELECT 'email', 1, (SELECT count(*) FROM email WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM k))
UNION ALL SELECT 'note', 94, (SELECT count(*) FROM note WHERE object_type_id = 94 AND object_id IN (SELECT contact_id FROM k))
UNION ALL SELECT 'note', 1, (SELECT count(*) FROM note WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM k))
UNION ALL SELECT 'email', 94, (SELECT count(*) FROM email WHERE object_type_id = 94 AND object_id IN (SELECT contact_id FROM k))
UNION ALL SELECT 'invoice_detail', 1, (SELECT count(*) FROM invoice_detail WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM k))
