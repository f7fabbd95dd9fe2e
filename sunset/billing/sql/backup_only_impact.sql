-- Money only the backup holds, and a risk tier.
SELECT count(*) AS unique_count, coalesce(sum(amount), 0) AS total_amount, coalesce(avg(amount), 0) AS average_amount,
       coalesce(max(amount), 0) AS max_amount,
       CASE WHEN count(*) = 0 THEN 'NONE' WHEN coalesce(sum(amount), 0) > 100000 THEN 'HIGH'
            WHEN coalesce(sum(amount), 0) > 10000 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM (SELECT * FROM subscription_invoice_detail_1 b WHERE NOT EXISTS (SELECT 1 FROM subscription_invoice_detail m WHERE m.subscription_invoice_detail_id = b.subscription_invoice_detail_id)) x
