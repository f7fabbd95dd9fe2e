-- Line matches per due year of their bill.
WITH p AS (
  SELECT 'invoice_detail' AS table_name, b.payment_due_date AS due FROM invoice_detail d JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id WHERE b.payment_due_date > TIMESTAMP '1900-01-01'
  UNION ALL
  SELECT 'subscription_invoice_detail', b.payment_due_date FROM subscription_invoice_detail s JOIN invoice_detail d ON d.invoice_detail_id = s.invoice_detail_id JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id WHERE b.payment_due_date > TIMESTAMP '1900-01-01'
), den AS (SELECT table_name, count(*) AS n FROM p GROUP BY table_name)
SELECT p.table_name, CAST(year(due) AS INTEGER) AS payment_year, count(*) AS record_count,
       round(count(*) * 100.0 / den.n, 2) AS percentage, min(due) AS earliest_due, max(due) AS latest_due
FROM p JOIN den USING (table_name) WHERE due < TIMESTAMP '2030-01-01'
GROUP BY p.table_name, year(due), den.n
