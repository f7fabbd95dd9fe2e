-- Line matches deletable versus retained at five years by due date.
WITH p AS (
  SELECT 'invoice_detail' AS table_name, d.invoice_detail_id AS id, b.payment_due_date AS due FROM invoice_detail d JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id WHERE b.payment_due_date > TIMESTAMP '1900-01-01'
  UNION ALL
  SELECT 'subscription_invoice_detail', s.subscription_invoice_detail_id, b.payment_due_date FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id WHERE b.payment_due_date > TIMESTAMP '1900-01-01'
), tn(table_name) AS (VALUES ('invoice_detail'), ('subscription_invoice_detail')),
cats(category) AS (VALUES ('deletable'), ('retained')),
den AS (SELECT tn.table_name, count(p.id) AS n FROM tn LEFT JOIN p USING (table_name) GROUP BY tn.table_name)
SELECT tn.table_name, c.category, count(p.id) AS record_count,
       CASE WHEN den.n = 0 THEN NULL ELSE round(count(p.id) * 100.0 / den.n, 2) END AS percentage,
       min(p.id) AS min_id, max(p.id) AS max_id
FROM tn CROSS JOIN cats c JOIN den ON den.table_name = tn.table_name
LEFT JOIN p ON p.table_name = tn.table_name
  AND ((c.category = 'deletable' AND p.due < TIMESTAMP '2021-01-01') OR (c.category = 'retained' AND p.due >= TIMESTAMP '2021-01-01'))
GROUP BY tn.table_name, c.category, den.n
