-- Rows a full cleanup run deletes per table (nothing is refused at this data's shares).
WITH ck AS (SELECT c.contact_id FROM contact c WHERE c.object_type_id = 49 AND (c.contact_type_id = 3 OR starts_with(c.contact_name, 'ZY'))
    AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND NOT EXISTS (SELECT 1 FROM tenant t WHERE t.object_type_id = 49 AND t.object_id = c.contact_id
      AND (t.to_date IS NULL OR t.to_date = TIMESTAMP '0001-01-01' OR t.to_date >= TIMESTAMP '2019-01-01'))),
c_contact AS (SELECT contact_id AS k FROM ck),
c_tenant AS (SELECT tenant_id AS k FROM tenant WHERE object_type_id = 49 AND object_id IN (SELECT contact_id FROM ck)),
c_note AS (SELECT note_id AS k FROM note WHERE object_type_id = 49 AND object_id IN (SELECT contact_id FROM ck)),
c_email AS (SELECT email_id AS k FROM email WHERE object_type_id = 49 AND object_id IN (SELECT contact_id FROM ck)), ak AS (SELECT DISTINCT c.contact_id FROM contact c JOIN tenant t ON t.contact_id = c.contact_id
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
SELECT 'reading' AS table_name, (SELECT count(*) FROM reading WHERE reading_id IN (SELECT reading_id AS k FROM (SELECT r.reading_id FROM reading r WHERE r.date_imported < TIMESTAMP '2024-01-01'
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.guid = r.guid)
    AND NOT EXISTS (SELECT 1 FROM sm_usage u WHERE u.reading_id = r.reading_id)) x)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'sm_usage' AS table_name, (SELECT count(*) FROM sm_usage WHERE sm_usage_id IN (SELECT NULL::BIGINT AS k WHERE false)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'contact' AS table_name, (SELECT count(*) FROM contact WHERE contact_id IN (SELECT k FROM c_contact UNION SELECT k FROM a_contact)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'tenant' AS table_name, (SELECT count(*) FROM tenant WHERE tenant_id IN (SELECT k FROM c_tenant UNION SELECT k FROM a_tenant)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'invoice' AS table_name, (SELECT count(*) FROM invoice WHERE invoice_id IN (SELECT k FROM a_invoice)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'journal_entry' AS table_name, (SELECT count(*) FROM journal_entry WHERE journal_entry_id IN (SELECT k FROM a_journal_entry)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'note' AS table_name, (SELECT count(*) FROM note WHERE note_id IN (SELECT k FROM c_note UNION SELECT k FROM a_note)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'email' AS table_name, (SELECT count(*) FROM email WHERE email_id IN (SELECT k FROM c_email UNION SELECT k FROM a_email)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'invoice_detail' AS table_name, (SELECT count(*) FROM invoice_detail WHERE invoice_detail_id IN (SELECT k FROM a_invoice_detail)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'sm_bill' AS table_name, (SELECT count(*) FROM sm_bill WHERE sm_bill_id IN (SELECT k FROM a_sm_bill)) AS rows_deleted, false AS refused
UNION ALL
SELECT 'subscription_invoice_detail' AS table_name, (SELECT count(*) FROM subscription_invoice_detail WHERE subscription_invoice_detail_id IN (SELECT k FROM a_subscription_invoice_detail)) AS rows_deleted, false AS refused
