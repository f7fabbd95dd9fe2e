-- Each line labelled keep, archive, delete or undated.
SELECT invoice_detail_id, CASE WHEN coalesce(created_date, updated_date, invoice_date) IS NULL THEN 'undated' WHEN coalesce(created_date, updated_date, invoice_date) >= TIMESTAMP '2023-01-01' THEN 'keep'
  WHEN coalesce(created_date, updated_date, invoice_date) >= TIMESTAMP '2019-01-01' THEN 'archive' ELSE 'delete' END AS tier
FROM invoice_detail
