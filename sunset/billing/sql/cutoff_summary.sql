-- Reading, account and community cutoffs with estimates and shares.
WITH r AS (
  SELECT (SELECT coalesce(max(reading_id), 0) FROM reading WHERE date_imported < TIMESTAMP '2024-01-01') AS cutoff_id,
         (SELECT count(*) FROM reading r WHERE r.date_imported < TIMESTAMP '2024-01-01'
            AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)) AS est,
         (SELECT count(*) FROM reading) AS total
), a AS (
  SELECT coalesce(max(c.contact_id), 0) AS cutoff_id, count(*) AS est FROM (
    SELECT DISTINCT c.contact_id FROM contact c JOIN tenant t ON t.contact_id = c.contact_id
    WHERE t.to_date IS NOT NULL AND t.to_date <> TIMESTAMP '0001-01-01' AND t.to_date < TIMESTAMP '2019-01-01'
      AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.object_type_id = 1 AND i.object_id = c.contact_id AND i.invoice_date >= TIMESTAMP '2019-01-01')
      AND NOT EXISTS (SELECT 1 FROM journal_entry j WHERE j.object_type_id = 1 AND j.object_id = c.contact_id AND j.journal_entry_date >= TIMESTAMP '2019-01-01')
      AND NOT EXISTS (SELECT 1 FROM email e WHERE e.object_type_id = 1 AND e.object_id = c.contact_id AND e.email_date >= TIMESTAMP '2019-01-01')
      AND NOT EXISTS (SELECT 1 FROM note n WHERE n.object_type_id = 94 AND n.object_id = c.contact_id AND n.last_updated_on >= TIMESTAMP '2019-01-01')
  ) c
), m AS (
  SELECT coalesce(max(c.contact_id), 0) AS cutoff_id, count(*) AS est FROM contact c
  WHERE c.contact_type_id IN (1, 2, 3) AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND (c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY')
    AND NOT EXISTS (SELECT 1 FROM tenant t WHERE t.object_type_id = 49 AND t.object_id = c.contact_id
                    AND (t.to_date IS NULL OR t.to_date >= TIMESTAMP '2019-01-01'))
), ct AS (SELECT count(*) AS n FROM contact)
SELECT 'readings' AS cutoff_type, r.cutoff_id, TIMESTAMP '2024-01-01' AS cutoff_date, r.est AS estimated_deletions,
       CASE WHEN r.total = 0 THEN NULL ELSE round(r.est * 100.0 / r.total, 2) END AS percentage FROM r
UNION ALL SELECT 'accounts', a.cutoff_id, TIMESTAMP '2019-01-01', a.est, CASE WHEN ct.n = 0 THEN NULL ELSE round(a.est * 100.0 / ct.n, 2) END FROM a, ct
UNION ALL SELECT 'communities', m.cutoff_id, TIMESTAMP '2019-01-01', m.est, CASE WHEN ct.n = 0 THEN NULL ELSE round(m.est * 100.0 / ct.n, 2) END FROM m, ct
