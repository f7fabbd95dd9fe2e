-- First 20 rows only the backup holds.
SELECT subscription_invoice_detail_id, subscription_id, invoice_detail_id, amount, created_on, updated_on FROM (SELECT * FROM subscription_invoice_detail_1 b WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m WHERE m.subscription_invoice_detail_id = b.subscription_invoice_detail_id)) x
ORDER BY subscription_invoice_detail_id NULLS FIRST, amount NULLS FIRST, updated_on NULLS FIRST LIMIT 20
