-- Drop verdict from the rows only the backup holds.
WITH u AS (SELECT count(*) AS unique_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount FROM (SELECT * FROM subscription_invoice_detail_1 b WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m WHERE m.subscription_invoice_detail_id = b.subscription_invoice_detail_id)) x),
d AS (SELECT count(*) AS different_count FROM subscription_invoice_detail m JOIN subscription_invoice_detail_1 b ON b.subscription_invoice_detail_id = m.subscription_invoice_detail_id
      WHERE NOT (m.subscription_id = b.subscription_id AND m.invoice_detail_id = b.invoice_detail_id
          AND coalesce(m.amount, 0) = coalesce(b.amount, 0)
          AND coalesce(m.created_on, TIMESTAMP '1900-01-01') = coalesce(b.created_on, TIMESTAMP '1900-01-01')))
SELECT CASE WHEN unique_count = 0 THEN 'SAFE TO DELETE' WHEN total_amount > 50000 THEN 'DO NOT DELETE'
            WHEN total_amount > 1000 THEN 'INVESTIGATE FURTHER' ELSE 'MIGRATE FIRST' END AS recommendation,
       unique_count, total_amount, different_count,
       unique_count || ' rows exist only in the backup, holding ' || CAST(total_amount AS VARCHAR) || ' in amounts; '
         || different_count || ' shared rows differ in content' AS justification
FROM u, d
