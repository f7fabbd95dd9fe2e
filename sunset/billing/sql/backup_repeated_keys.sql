WITH versions AS (SELECT DISTINCT * FROM subscription_invoice_detail_1),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY subscription_invoice_detail_id) AS versions,
           row_number() OVER (PARTITION BY subscription_invoice_detail_id
                              ORDER BY updated_on NULLS FIRST, amount NULLS FIRST, created_on NULLS FIRST,
                                       subscription_id NULLS FIRST, invoice_detail_id NULLS FIRST, invoice_id NULLS FIRST) AS n
    FROM versions
)
SELECT a.subscription_invoice_detail_id, a.versions,
       a.subscription_id AS first_subscription_id, z.subscription_id AS last_subscription_id,
       a.invoice_detail_id AS first_invoice_detail_id, z.invoice_detail_id AS last_invoice_detail_id,
       a.invoice_id AS first_invoice_id, z.invoice_id AS last_invoice_id,
       a.amount AS first_amount, z.amount AS last_amount,
       a.created_on AS first_created_on, z.created_on AS last_created_on,
       a.updated_on AS first_updated_on, z.updated_on AS last_updated_on
FROM ranked a JOIN ranked z USING (subscription_invoice_detail_id)
WHERE a.n = 1 AND z.n = z.versions AND a.versions > 1
