-- Rows the account purge deletes per table.
WITH ak AS (SELECT DISTINCT c.contact_id FROM contact c JOIN tenant t ON t.contact_id = c.contact_id
    WHERE t.to_date IS NOT NULL AND t.to_date <> TIMESTAMP '0001-01-01' AND t.to_date < TIMESTAMP '2019-01-01'
    AND NOT EXISTS (SELECT 1 FROM invoice i WHERE i.object_type_id = 1 AND i.object_id = c.contact_id AND i.invoice_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM journal_entry j WHERE j.object_type_id = 1 AND j.object_id = c.contact_id AND j.journal_entry_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM email e WHERE e.object_type_id = 1 AND e.object_id = c.contact_id AND e.email_date >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM note n WHERE n.object_type_id = 94 AND n.object_id = c.contact_id AND n.last_updated_on >= TIMESTAMP '2019-01-01')
    AND NOT EXISTS (SELECT 1 FROM tenant t2 WHERE t2.contact_id = c.contact_id
      AND (t2.to_date IS NULL OR t2.to_date = TIMESTAMP '0001-01-01' OR t2.to_date >= TIMESTAMP '2019-01-01'))),
a_contact AS (SELECT contact_id AS k FROM ak),
a_tenant AS (SELECT tenant_id AS k FROM tenant WHERE contact_id IN (SELECT contact_id FROM ak)),
a_invoice AS (SELECT invoice_id AS k FROM invoice WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM ak)),
a_journal_entry AS (SELECT journal_entry_id AS k FROM journal_entry WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM ak)),
a_email AS (SELECT email_id AS k FROM email WHERE object_type_id = 1 AND object_id IN (SELECT contact_id FROM ak)),
a_note AS (SELECT note_id AS k FROM note WHERE object_type_id IN (1, 94) AND object_id IN (SELECT contact_id FROM ak)),
a_invoice_detail AS (SELECT invoice_detail_id AS k FROM invoice_detail WHERE invoice_id IN (SELECT k FROM a_invoice)),
a_sm_bill AS (SELECT sm_bill_id AS k FROM sm_bill WHERE invoice_id IN (SELECT k FROM a_invoice)),
a_subscription_invoice_detail AS (SELECT subscription_invoice_detail_id AS k FROM subscription_invoice_detail WHERE invoice_detail_id IN (SELECT k FROM a_invoice_detail))
SELECT 'contact' AS table_name, (SELECT count(*) FROM contact) AS rows_before, (SELECT count(*) FROM contact WHERE contact_id IN (SELECT k FROM a_contact)) AS rows_deleted,
  (SELECT count(*) FROM contact) - (SELECT count(*) FROM contact WHERE contact_id IN (SELECT k FROM a_contact)) AS rows_after
UNION ALL
SELECT 'tenant' AS table_name, (SELECT count(*) FROM tenant) AS rows_before, (SELECT count(*) FROM tenant WHERE tenant_id IN (SELECT k FROM a_tenant)) AS rows_deleted,
  (SELECT count(*) FROM tenant) - (SELECT count(*) FROM tenant WHERE tenant_id IN (SELECT k FROM a_tenant)) AS rows_after
UNION ALL
SELECT 'invoice' AS table_name, (SELECT count(*) FROM invoice) AS rows_before, (SELECT count(*) FROM invoice WHERE invoice_id IN (SELECT k FROM a_invoice)) AS rows_deleted,
  (SELECT count(*) FROM invoice) - (SELECT count(*) FROM invoice WHERE invoice_id IN (SELECT k FROM a_invoice)) AS rows_after
UNION ALL
SELECT 'journal_entry' AS table_name, (SELECT count(*) FROM journal_entry) AS rows_before, (SELECT count(*) FROM journal_entry WHERE journal_entry_id IN (SELECT k FROM a_journal_entry)) AS rows_deleted,
  (SELECT count(*) FROM journal_entry) - (SELECT count(*) FROM journal_entry WHERE journal_entry_id IN (SELECT k FROM a_journal_entry)) AS rows_after
UNION ALL
SELECT 'note' AS table_name, (SELECT count(*) FROM note) AS rows_before, (SELECT count(*) FROM note WHERE note_id IN (SELECT k FROM a_note)) AS rows_deleted,
  (SELECT count(*) FROM note) - (SELECT count(*) FROM note WHERE note_id IN (SELECT k FROM a_note)) AS rows_after
UNION ALL
SELECT 'email' AS table_name, (SELECT count(*) FROM email) AS rows_before, (SELECT count(*) FROM email WHERE email_id IN (SELECT k FROM a_email)) AS rows_deleted,
  (SELECT count(*) FROM email) - (SELECT count(*) FROM email WHERE email_id IN (SELECT k FROM a_email)) AS rows_after
UNION ALL
SELECT 'invoice_detail' AS table_name, (SELECT count(*) FROM invoice_detail) AS rows_before, (SELECT count(*) FROM invoice_detail WHERE invoice_detail_id IN (SELECT k FROM a_invoice_detail)) AS rows_deleted,
  (SELECT count(*) FROM invoice_detail) - (SELECT count(*) FROM invoice_detail WHERE invoice_detail_id IN (SELECT k FROM a_invoice_detail)) AS rows_after
UNION ALL
SELECT 'sm_bill' AS table_name, (SELECT count(*) FROM sm_bill) AS rows_before, (SELECT count(*) FROM sm_bill WHERE sm_bill_id IN (SELECT k FROM a_sm_bill)) AS rows_deleted,
  (SELECT count(*) FROM sm_bill) - (SELECT count(*) FROM sm_bill WHERE sm_bill_id IN (SELECT k FROM a_sm_bill)) AS rows_after
UNION ALL
SELECT 'subscription_invoice_detail' AS table_name, (SELECT count(*) FROM subscription_invoice_detail) AS rows_before, (SELECT count(*) FROM subscription_invoice_detail WHERE subscription_invoice_detail_id IN (SELECT k FROM a_subscription_invoice_detail)) AS rows_deleted,
  (SELECT count(*) FROM subscription_invoice_detail) - (SELECT count(*) FROM subscription_invoice_detail WHERE subscription_invoice_detail_id IN (SELECT k FROM a_subscription_invoice_detail)) AS rows_after
