-- Highest id and count of inactive accounts.
SELECT coalesce(max(contact_id), 0) AS cutoff_id, TIMESTAMP '2019-01-01' AS cutoff_date, count(*) AS candidates
FROM (SELECT c.contact_id, max(t.to_date) AS last_move_out
  FROM contact c JOIN tenant t ON t.contact_id = c.contact_id
  WHERE t.to_date IS NOT NULL AND t.to_date <> TIMESTAMP '0001-01-01' AND t.to_date < TIMESTAMP '2019-01-01'
    AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.object_type_id = 1 AND i.object_id = c.contact_id AND i.invoice_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM journal_entry j WHERE j.object_type_id = 1 AND j.object_id = c.contact_id AND j.journal_entry_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM email e WHERE e.object_type_id = 1 AND e.object_id = c.contact_id AND e.email_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM note n WHERE n.object_type_id = 94 AND n.object_id = c.contact_id AND n.last_updated_on >= TIMESTAMP '2019-01-01')
  GROUP BY c.contact_id) a
