WITH dated AS (
    SELECT invoice_id, payment_due_date AS due,
           CASE WHEN payment_due_date >= TIMESTAMP '2021-01-01' THEN 'recent'
                WHEN payment_due_date > TIMESTAMP '1900-01-01' THEN 'old' ELSE 'invalid' END AS age
    FROM sm_bill
)
SELECT i.invoice_id,
       count(*) FILTER (age = 'old') AS old_bills,
       count(*) FILTER (age = 'recent') AS recent_bills,
       count(*) FILTER (age = 'invalid') AS invalid_bills,
       max(due) FILTER (age = 'old') AS last_old_due,
       max(due) FILTER (age = 'recent') AS last_recent_due,
       (SELECT count(*) FROM invoice_detail d WHERE d.invoice_id = i.invoice_id) AS kept_lines,
       (SELECT count(*) FROM invoice_detail d JOIN subscription_invoice_detail s ON s.invoice_detail_id = d.invoice_detail_id
        WHERE d.invoice_id = i.invoice_id) AS kept_subscription_lines
FROM invoice i JOIN dated USING (invoice_id)
GROUP BY i.invoice_id
HAVING count(*) FILTER (age = 'old') > 0 AND count(*) FILTER (age <> 'old') > 0
