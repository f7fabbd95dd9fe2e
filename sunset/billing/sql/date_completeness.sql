-- Lines with and without any own date.
SELECT 'Records with valid dates' AS category, count(*) FILTER (WHERE coalesce(created_date, updated_date, invoice_date) IS NOT NULL) AS record_count FROM invoice_detail
UNION ALL SELECT 'Records with missing dates', count(*) FILTER (WHERE coalesce(created_date, updated_date, invoice_date) IS NULL) FROM invoice_detail
