-- Deletable versus retained lines at five and three years.
WITH t AS (SELECT count(*) AS n FROM invoice_detail)
SELECT 'Records older than 5 years' AS category, count(*) AS records, round(count(*) * 100.0 / t.n, 2) AS percentage_of_total,
       CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS total_amount
FROM invoice_detail, t WHERE coalesce(created_date, updated_date, invoice_date) < TIMESTAMP '2021-01-01' GROUP BY t.n
UNION ALL
SELECT 'Records to retain (5 year policy)', count(*), round(count(*) * 100.0 / t.n, 2), CAST(round(sum(amount), 2) AS DECIMAL(28,2))
FROM invoice_detail, t WHERE coalesce(created_date, updated_date, invoice_date) >= TIMESTAMP '2021-01-01' GROUP BY t.n
UNION ALL
SELECT 'Records older than 3 years', count(*), round(count(*) * 100.0 / t.n, 2), CAST(round(sum(amount), 2) AS DECIMAL(28,2))
FROM invoice_detail, t WHERE coalesce(created_date, updated_date, invoice_date) < TIMESTAMP '2023-01-01' GROUP BY t.n
UNION ALL
SELECT 'Records to retain (3 year policy)', count(*), round(count(*) * 100.0 / t.n, 2), CAST(round(sum(amount), 2) AS DECIMAL(28,2))
FROM invoice_detail, t WHERE coalesce(created_date, updated_date, invoice_date) >= TIMESTAMP '2023-01-01' GROUP BY t.n
