-- Highest key, count and due range of lines dated by bills due before 2021.
WITH p AS (
  SELECT 'invoice_detail' AS table_name, d.invoice_detail_id AS id, b.payment_due_date AS due FROM invoice_detail d JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id
  UNION ALL
  SELECT 'subscription_invoice_detail', s.subscription_invoice_detail_id, b.payment_due_date FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id
), tn(table_name) AS (VALUES ('invoice_detail'), ('subscription_invoice_detail'))
SELECT tn.table_name, coalesce(max(p.id), 0) AS cutoff_id, count(p.id) AS deletable, min(p.due) AS oldest_due, max(p.due) AS newest_due
FROM tn LEFT JOIN p ON p.table_name = tn.table_name AND p.due > TIMESTAMP '1900-01-01' AND p.due < TIMESTAMP '2021-01-01'
GROUP BY tn.table_name
