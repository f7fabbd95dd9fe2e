-- Lines whose invoice's every bill is validly over five years old, and their subscription lines.
WITH inv AS (
  SELECT b.invoice_id FROM sm_bill b WHERE b.invoice_id IN (SELECT invoice_id FROM invoice)
  GROUP BY b.invoice_id
  HAVING bool_and(coalesce(b.payment_due_date > TIMESTAMP '1900-01-01' AND b.payment_due_date < TIMESTAMP '2021-01-01', false))
), dl AS (SELECT invoice_detail_id AS k FROM invoice_detail WHERE invoice_id IN (SELECT invoice_id FROM inv)),
ds AS (SELECT subscription_invoice_detail_id AS k FROM subscription_invoice_detail WHERE invoice_detail_id IN (SELECT k FROM dl)),
old_inv AS (SELECT DISTINCT b.invoice_id FROM sm_bill b JOIN invoice i ON i.invoice_id = b.invoice_id
            WHERE b.payment_due_date > TIMESTAMP '1900-01-01' AND b.payment_due_date < TIMESTAMP '2021-01-01'),
rl AS (SELECT invoice_detail_id FROM invoice_detail WHERE invoice_id IN (SELECT invoice_id FROM old_inv))
SELECT 'invoice_detail' AS table_name, (SELECT coalesce(max(invoice_detail_id), 0) FROM rl) AS cutoff_id,
  (SELECT count(*) FROM invoice_detail) AS rows_before, (SELECT count(*) FROM dl) AS rows_deleted,
  (SELECT count(*) FROM invoice_detail) - (SELECT count(*) FROM dl) AS rows_after
UNION ALL
SELECT 'subscription_invoice_detail',
  (SELECT coalesce(max(subscription_invoice_detail_id), 0) FROM subscription_invoice_detail WHERE invoice_detail_id IN (SELECT invoice_detail_id FROM rl)),
  (SELECT count(*) FROM subscription_invoice_detail), (SELECT count(*) FROM ds),
  (SELECT count(*) FROM subscription_invoice_detail) - (SELECT count(*) FROM ds)
