-- Lines deletable at 3, 5 and 7 years and the megabytes they occupy.
WITH t AS (SELECT count(*) AS n FROM invoice_detail), h(years, lim) AS (VALUES (3, TIMESTAMP '2023-01-01'), (5, TIMESTAMP '2021-01-01'), (7, TIMESTAMP '2019-01-01'))
SELECT h.years, (SELECT count(*) FROM invoice_detail WHERE coalesce(created_date, updated_date, invoice_date) < h.lim) AS deletable,
       round((SELECT count(*) FROM invoice_detail WHERE coalesce(created_date, updated_date, invoice_date) < h.lim) * 100.0 / t.n, 2) AS pct,
       round(19456.0 * (SELECT count(*) FROM invoice_detail WHERE coalesce(created_date, updated_date, invoice_date) < h.lim) / t.n, 2) AS est_mb
FROM h, t
