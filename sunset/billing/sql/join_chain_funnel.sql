-- Rows left after each hop from subscription line to a valid due date.
SELECT 1 AS step, count(*) AS record_count FROM subscription_invoice_detail
UNION ALL SELECT 2, count(*) FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id
UNION ALL SELECT 3, count(*) FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id
  JOIN invoice i ON i.invoice_id = d.invoice_id
UNION ALL SELECT 4, count(*) FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id
  JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id
UNION ALL SELECT 5, count(*) FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id
  JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id
  WHERE b.payment_due_date > TIMESTAMP '1900-01-01' AND b.payment_due_date < TIMESTAMP '2030-01-01'
