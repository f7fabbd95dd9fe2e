WITH held AS (
  SELECT DISTINCT invoice_id FROM sm_bill WHERE logical_unit_id IN (
    SELECT logical_unit_id FROM community_logical_unit_attribute
    WHERE lower(logical_unit_attribute_type) = 'legal hold' AND val_integer = 1)
), dated AS (
  SELECT *, nullif(coalesce(created_date, updated_date, l.invoice_date), TIMESTAMP '0001-01-01') AS d,
         l.invoice_id IN (SELECT invoice_id FROM held WHERE invoice_id IS NOT NULL) AS is_held
  FROM invoice_detail l
), tiered AS (
  SELECT invoice_detail_id, amount, year(d) AS year,
         CASE WHEN coalesce(is_held, false) OR d IS NULL OR d >= TIMESTAMP '2023-01-01' THEN 'keep'
              WHEN d >= TIMESTAMP '2019-01-01' THEN 'archive' ELSE 'delete' END AS tier
  FROM dated
), lines AS (SELECT DISTINCT invoice_detail_id, year, tier FROM tiered)
SELECT 'invoice_detail' AS table_name, tier, year, count(*) AS rows, sum(amount)::DECIMAL(28,2) AS amount FROM tiered GROUP BY ALL
UNION ALL
SELECT 'subscription_invoice_detail', coalesce(tier, 'keep'), year, count(*), sum(amount)::DECIMAL(28,2)
FROM subscription_invoice_detail LEFT JOIN lines USING (invoice_detail_id) GROUP BY ALL
