-- Lines deletable by due date at 3 and 7 years, against the whole table.
WITH t AS (SELECT count(*) AS n FROM invoice_detail), h(years, lim) AS (VALUES (3, TIMESTAMP '2023-01-01'), (7, TIMESTAMP '2019-01-01')),
p AS (SELECT b.payment_due_date AS due FROM invoice_detail d JOIN invoice i ON i.invoice_id = d.invoice_id JOIN sm_bill b ON b.invoice_id = i.invoice_id WHERE b.payment_due_date > TIMESTAMP '1900-01-01')
SELECT h.years, (SELECT count(*) FROM p WHERE due < h.lim) AS deletable,
       round((SELECT count(*) FROM p WHERE due < h.lim) * 100.0 / t.n, 2) AS share,
       round(19.0 * (SELECT count(*) FROM p WHERE due < h.lim) / t.n, 2) AS est_gb
FROM h, t
