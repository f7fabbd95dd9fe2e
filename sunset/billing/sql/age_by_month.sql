-- Invoice lines per month over the last three years.
SELECT strftime(coalesce(created_date, updated_date, invoice_date), '%Y-%m') AS month, count(*) AS records, CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS total_amount
FROM invoice_detail WHERE coalesce(created_date, updated_date, invoice_date) >= TIMESTAMP '2023-01-01' GROUP BY 1 ORDER BY 1 DESC
