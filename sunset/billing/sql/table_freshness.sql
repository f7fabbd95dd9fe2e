-- Per line table: rows, oldest and newest own date, days since the newest.
SELECT 'invoice_detail' AS table_name, count(*) AS records, min(coalesce(created_date, updated_date, invoice_date)) AS oldest, max(coalesce(created_date, updated_date, invoice_date)) AS newest,
       CAST(date_diff('day', CAST(max(coalesce(created_date, updated_date, invoice_date)) AS DATE), DATE '2026-01-01') AS INTEGER) AS days_since_newest FROM invoice_detail
UNION ALL SELECT 'subscription_invoice_detail', count(*), min(coalesce(created_on, updated_on)), max(coalesce(created_on, updated_on)),
       CAST(date_diff('day', CAST(max(coalesce(created_on, updated_on)) AS DATE), DATE '2026-01-01') AS INTEGER) FROM subscription_invoice_detail
UNION ALL SELECT 'subscription_invoice_detail_1', count(*), min(coalesce(created_on, updated_on)), max(coalesce(created_on, updated_on)),
       CAST(date_diff('day', CAST(max(coalesce(created_on, updated_on)) AS DATE), DATE '2026-01-01') AS INTEGER) FROM subscription_invoice_detail_1
