-- Columns and types of the twelve tables.
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
  CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'VARCHAR' THEN 'string'
       WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(replace(data_type, ' ', '')) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('reading', 'sm_usage', 'contact', 'tenant', 'invoice', 'journal_entry', 'note', 'email',
  'invoice_detail', 'sm_bill', 'subscription_invoice_detail', 'subscription_invoice_detail_1')
