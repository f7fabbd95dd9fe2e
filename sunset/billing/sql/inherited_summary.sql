-- Formatted per-table totals, validly dated matches and five-year deletable matches.
WITH p AS (
  SELECT 'invoice_detail' AS table_name, b.payment_due_date AS due FROM invoice_detail d JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id
  UNION ALL SELECT 'subscription_invoice_detail', b.payment_due_date FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id
)
SELECT 'invoice_detail' AS table_name, 'total' AS metric, format('{:,}', (SELECT count(*) FROM invoice_detail)) AS value
UNION ALL SELECT 'subscription_invoice_detail', 'total', format('{:,}', (SELECT count(*) FROM subscription_invoice_detail))
UNION ALL SELECT tn, 'validly_dated', format('{:,}', (SELECT count(*) FROM p WHERE p.table_name = tn AND due > TIMESTAMP '1900-01-01' AND due < TIMESTAMP '2030-01-01'))
  FROM (VALUES ('invoice_detail'), ('subscription_invoice_detail')) v(tn)
UNION ALL SELECT tn, 'deletable_5y', format('{:,}', (SELECT count(*) FROM p WHERE p.table_name = tn AND due > TIMESTAMP '1900-01-01' AND due < TIMESTAMP '2021-01-01'))
  FROM (VALUES ('invoice_detail'), ('subscription_invoice_detail')) v(tn)
