-- Rows read, quarantined (NULL key) and written per table.
SELECT 'reading' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE reading_id IS NULL) AS rows_quarantined, count(reading_id) AS rows_written FROM reading
UNION ALL
SELECT 'sm_usage' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE sm_usage_id IS NULL) AS rows_quarantined, count(sm_usage_id) AS rows_written FROM sm_usage
UNION ALL
SELECT 'contact' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE contact_id IS NULL) AS rows_quarantined, count(contact_id) AS rows_written FROM contact
UNION ALL
SELECT 'tenant' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE tenant_id IS NULL) AS rows_quarantined, count(tenant_id) AS rows_written FROM tenant
UNION ALL
SELECT 'invoice' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE invoice_id IS NULL) AS rows_quarantined, count(invoice_id) AS rows_written FROM invoice
UNION ALL
SELECT 'journal_entry' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE journal_entry_id IS NULL) AS rows_quarantined, count(journal_entry_id) AS rows_written FROM journal_entry
UNION ALL
SELECT 'note' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE note_id IS NULL) AS rows_quarantined, count(note_id) AS rows_written FROM note
UNION ALL
SELECT 'email' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE email_id IS NULL) AS rows_quarantined, count(email_id) AS rows_written FROM email
UNION ALL
SELECT 'invoice_detail' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE invoice_detail_id IS NULL) AS rows_quarantined, count(invoice_detail_id) AS rows_written FROM invoice_detail
UNION ALL
SELECT 'sm_bill' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE sm_bill_id IS NULL) AS rows_quarantined, count(sm_bill_id) AS rows_written FROM sm_bill
UNION ALL
SELECT 'subscription_invoice_detail' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE subscription_invoice_detail_id IS NULL) AS rows_quarantined, count(subscription_invoice_detail_id) AS rows_written FROM subscription_invoice_detail
UNION ALL
SELECT 'subscription_invoice_detail_1' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE subscription_invoice_detail_id IS NULL) AS rows_quarantined, count(subscription_invoice_detail_id) AS rows_written FROM subscription_invoice_detail_1
