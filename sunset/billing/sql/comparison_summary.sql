-- Metric rows comparing main table and backup.
WITH c AS (
  SELECT (SELECT count(*) FROM subscription_invoice_detail) AS main_rows, (SELECT count(*) FROM subscription_invoice_detail_1) AS backup_rows,
         (SELECT count(*) FROM subscription_invoice_detail m JOIN subscription_invoice_detail_1 b ON b.subscription_invoice_detail_id = m.subscription_invoice_detail_id) AS both_,
         (SELECT count(*) FROM (SELECT * FROM subscription_invoice_detail_1 b WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m WHERE m.subscription_invoice_detail_id = b.subscription_invoice_detail_id)) x) AS backup_only,
         (SELECT count(*) FROM subscription_invoice_detail m WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail_1 b WHERE b.subscription_invoice_detail_id = m.subscription_invoice_detail_id)) AS main_only,
         (SELECT strftime(min(coalesce(created_on, updated_on)), '%Y-%m-%d %H:%M:%S') FROM subscription_invoice_detail) AS mo,
         (SELECT strftime(max(coalesce(created_on, updated_on)), '%Y-%m-%d %H:%M:%S') FROM subscription_invoice_detail) AS mn,
         (SELECT strftime(min(coalesce(created_on, updated_on)), '%Y-%m-%d %H:%M:%S') FROM subscription_invoice_detail_1) AS bo,
         (SELECT strftime(max(coalesce(created_on, updated_on)), '%Y-%m-%d %H:%M:%S') FROM subscription_invoice_detail_1) AS bn
)
SELECT 'main_rows' AS metric, CAST(main_rows AS VARCHAR) AS value FROM c
UNION ALL SELECT 'backup_rows', CAST(backup_rows AS VARCHAR) FROM c
UNION ALL SELECT 'both', CAST(both_ AS VARCHAR) FROM c
UNION ALL SELECT 'backup_only', CAST(backup_only AS VARCHAR) FROM c
UNION ALL SELECT 'main_only', CAST(main_only AS VARCHAR) FROM c
UNION ALL SELECT 'main_oldest', mo FROM c
UNION ALL SELECT 'main_newest', mn FROM c
UNION ALL SELECT 'backup_oldest', bo FROM c
UNION ALL SELECT 'backup_newest', bn FROM c
UNION ALL SELECT 'safe_to_drop', CASE WHEN backup_only = 0 THEN 'YES' ELSE 'NO' END FROM c
