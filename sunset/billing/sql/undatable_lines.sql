-- Lines that reach an invoice without any bill.
WITH u AS (SELECT i.invoice_id FROM invoice i WHERE NOT EXISTS (SELECT 1 FROM sm_bill b WHERE b.invoice_id = i.invoice_id))
SELECT 'invoice_detail' AS table_name, count(*) AS record_count FROM invoice_detail d WHERE d.invoice_id IN (SELECT invoice_id FROM u)
UNION ALL
SELECT 'subscription_invoice_detail', count(*) FROM subscription_invoice_detail s
WHERE s.invoice_detail_id IN (SELECT d.invoice_detail_id FROM invoice_detail d WHERE d.invoice_id IN (SELECT invoice_id FROM u))
