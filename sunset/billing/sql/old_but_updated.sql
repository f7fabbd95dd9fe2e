-- Lines created over five years ago but updated within the last year.
SELECT count(*) AS record_count FROM invoice_detail
WHERE coalesce(created_date, invoice_date) < TIMESTAMP '2021-01-01' AND updated_date >= TIMESTAMP '2025-01-01'
