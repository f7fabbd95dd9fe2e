-- Invoice lines per year of their own date.
SELECT CAST(year(coalesce(created_date, updated_date, invoice_date)) AS INTEGER) AS year, count(*) AS records,
       round(count(*) * 100.0 / (SELECT count(*) FROM invoice_detail), 2) AS percentage,
       CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS total_amount
FROM invoice_detail GROUP BY 1 ORDER BY 1 DESC NULLS LAST
