-- Key-matched pairs by content status.
WITH p AS (
  SELECT CASE
    WHEN (m.subscription_id = b.subscription_id AND m.invoice_detail_id = b.invoice_detail_id
          AND coalesce(m.amount, 0) = coalesce(b.amount, 0)
          AND coalesce(m.created_on, TIMESTAMP '1900-01-01') = coalesce(b.created_on, TIMESTAMP '1900-01-01')) THEN 'identical'
    WHEN NOT (m.subscription_id = b.subscription_id AND m.invoice_detail_id = b.invoice_detail_id
          AND coalesce(m.amount, 0) = coalesce(b.amount, 0)
          AND coalesce(m.created_on, TIMESTAMP '1900-01-01') = coalesce(b.created_on, TIMESTAMP '1900-01-01')) THEN 'different'
    ELSE 'undetermined' END AS s
  FROM subscription_invoice_detail m JOIN subscription_invoice_detail_1 b ON b.subscription_invoice_detail_id = m.subscription_invoice_detail_id
), st(s) AS (VALUES ('identical'), ('different'), ('undetermined')), n AS (SELECT count(*) AS n FROM p)
SELECT st.s AS content_status, count(p.s) AS record_count,
       CASE WHEN n.n = 0 THEN NULL ELSE round(count(p.s) * 100.0 / n.n, 2) END AS percentage
FROM st CROSS JOIN n LEFT JOIN p ON p.s = st.s GROUP BY st.s, n.n
