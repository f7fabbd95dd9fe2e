-- Line matches whose due date is zero, in the far future, or implausibly old.
WITH p AS (SELECT b.payment_due_date AS due FROM invoice_detail d JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id)
SELECT 'zero' AS date_issue, count(*) FILTER (WHERE due = TIMESTAMP '0001-01-01') AS record_count FROM p
UNION ALL SELECT 'future', count(*) FILTER (WHERE due > TIMESTAMP '2030-01-01') FROM p
UNION ALL SELECT 'too_old', count(*) FILTER (WHERE due < TIMESTAMP '1990-01-01' AND due <> TIMESTAMP '0001-01-01') FROM p
