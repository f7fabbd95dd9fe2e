-- Per owner type, rows and key range of each polymorphic table.
SELECT 'contact' AS table_name, object_type_id, count(*) AS rows, min(contact_id) AS min_id, max(contact_id) AS max_id FROM contact GROUP BY object_type_id
UNION ALL
SELECT 'tenant' AS table_name, object_type_id, count(*) AS rows, min(tenant_id) AS min_id, max(tenant_id) AS max_id FROM tenant GROUP BY object_type_id
UNION ALL
SELECT 'invoice' AS table_name, object_type_id, count(*) AS rows, min(invoice_id) AS min_id, max(invoice_id) AS max_id FROM invoice GROUP BY object_type_id
UNION ALL
SELECT 'journal_entry' AS table_name, object_type_id, count(*) AS rows, min(journal_entry_id) AS min_id, max(journal_entry_id) AS max_id FROM journal_entry GROUP BY object_type_id
UNION ALL
SELECT 'note' AS table_name, object_type_id, count(*) AS rows, min(note_id) AS min_id, max(note_id) AS max_id FROM note GROUP BY object_type_id
UNION ALL
SELECT 'email' AS table_name, object_type_id, count(*) AS rows, min(email_id) AS min_id, max(email_id) AS max_id FROM email GROUP BY object_type_id
UNION ALL
SELECT 'invoice_detail' AS table_name, object_type_id, count(*) AS rows, min(invoice_detail_id) AS min_id, max(invoice_detail_id) AS max_id FROM invoice_detail GROUP BY object_type_id
