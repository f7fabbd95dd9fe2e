WITH missing AS (
  SELECT DISTINCT * FROM subscription_invoice_detail_1 b
  WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m
                    WHERE m.subscription_invoice_detail_id = b.subscription_invoice_detail_id)
)
SELECT *, 'main' AS origin FROM subscription_invoice_detail
UNION ALL
SELECT *, 'backup' FROM missing
QUALIFY count(*) OVER (PARTITION BY subscription_invoice_detail_id) = 1
