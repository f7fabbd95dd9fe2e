-- Invoice lines whose own date is before 2021-01-01.
SELECT invoice_detail_id, invoice_id, coalesce(created_date, updated_date, invoice_date) AS own_date, amount FROM invoice_detail
WHERE coalesce(created_date, updated_date, invoice_date) < TIMESTAMP '2021-01-01'
