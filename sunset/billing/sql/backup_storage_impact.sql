-- Space dropping the backup would free.
WITH r AS (SELECT (SELECT count(*) FROM subscription_invoice_detail_1) AS backup_rows, (SELECT count(*) FROM (SELECT * FROM subscription_invoice_detail_1 b WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m WHERE m.subscription_invoice_detail_id = b.subscription_invoice_detail_id)) x) AS unique_rows)
SELECT backup_rows, unique_rows, 11737.0::DOUBLE AS backup_mb, CASE WHEN unique_rows = 0 THEN 'FULL' ELSE 'PARTIAL' END AS savings,
       CASE WHEN unique_rows = 0 THEN 11737.0 ELSE round(11737.0 * (backup_rows - unique_rows) / backup_rows, 2) END::DOUBLE AS savable_mb
FROM r
