-- Backup-only rows per year of own date.
SELECT CAST(year(coalesce(created_on, updated_on)) AS INTEGER) AS year, count(*) AS record_count,
       min(coalesce(created_on, updated_on)) AS earliest, max(coalesce(created_on, updated_on)) AS latest
FROM (SELECT * FROM subscription_invoice_detail_1 b WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m WHERE m.subscription_invoice_detail_id = b.subscription_invoice_detail_id)) x GROUP BY 1
