-- Lines older than three years per year: rows, rows above 10000, max and mean amount.
SELECT CAST(year(coalesce(created_date, updated_date, invoice_date)) AS INTEGER) AS year, count(*) AS records, count(*) FILTER (WHERE amount > 10000) AS high_value,
       max(amount) AS max_amount, avg(CAST(amount AS DOUBLE)) AS avg_amount
FROM invoice_detail WHERE coalesce(created_date, updated_date, invoice_date) < TIMESTAMP '2023-01-01' GROUP BY 1
