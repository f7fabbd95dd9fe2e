-- Rows, distinct link values and key range of the subscription lines.
SELECT count(*) AS rows, count(DISTINCT subscription_id) AS subscriptions, count(DISTINCT invoice_detail_id) AS invoice_lines,
       count(DISTINCT invoice_id) AS invoices, min(subscription_invoice_detail_id) AS min_id, max(subscription_invoice_detail_id) AS max_id
FROM subscription_invoice_detail
