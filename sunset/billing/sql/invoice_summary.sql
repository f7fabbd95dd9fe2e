-- Formatted decision-report metrics.
SELECT 'Total invoice_detail records' AS metric, format('{:,}', count(*)) AS value FROM invoice_detail
UNION ALL SELECT 'Deletable (5 years)', format('{:,}', count(*)) FROM invoice_detail WHERE coalesce(created_date, updated_date, invoice_date) < TIMESTAMP '2021-01-01'
UNION ALL SELECT 'Deletable (3 years)', format('{:,}', count(*)) FROM invoice_detail WHERE coalesce(created_date, updated_date, invoice_date) < TIMESTAMP '2023-01-01'
UNION ALL SELECT 'Backup table records', format('{:,}', count(*)) FROM subscription_invoice_detail_1
