-- Overlap on the non-unique pair (subscription_id, invoice_id), counting matching pairs.
WITH bn AS (SELECT count(*) AS n FROM subscription_invoice_detail_1),
both_ AS (SELECT count(*) AS c FROM subscription_invoice_detail m JOIN subscription_invoice_detail_1 b ON b.subscription_id = m.subscription_id AND b.invoice_id = m.invoice_id),
bo AS (SELECT count(*) AS c FROM subscription_invoice_detail_1 b WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m WHERE m.subscription_id = b.subscription_id AND m.invoice_id = b.invoice_id)),
mo AS (SELECT count(*) AS c FROM subscription_invoice_detail m WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail_1 b WHERE b.subscription_id = m.subscription_id AND b.invoice_id = m.invoice_id))
SELECT 'both' AS relationship, both_.c AS record_count, CASE WHEN bn.n = 0 THEN NULL ELSE round(both_.c * 100.0 / bn.n, 2) END AS pct_of_backup FROM both_, bn
UNION ALL SELECT 'backup_only', bo.c, CASE WHEN bn.n = 0 THEN NULL ELSE round(bo.c * 100.0 / bn.n, 2) END FROM bo, bn
UNION ALL SELECT 'main_only', mo.c, NULL FROM mo
