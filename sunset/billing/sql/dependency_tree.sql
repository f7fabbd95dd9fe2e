-- Paths of links walking child-ward from contact, up to five links.
WITH RECURSIVE links(child, child_col, parent, parent_col, type_id) AS (VALUES
  ('sm_usage', 'reading_id', 'reading', 'reading_id', NULL::INTEGER),
  ('tenant', 'contact_id', 'contact', 'contact_id', NULL),
  ('tenant', 'object_id', 'contact', 'contact_id', 49),
  ('invoice', 'object_id', 'contact', 'contact_id', 1),
  ('invoice', 'journal_entry_id', 'journal_entry', 'journal_entry_id', NULL),
  ('journal_entry', 'object_id', 'contact', 'contact_id', 1),
  ('note', 'object_id', 'contact', 'contact_id', 94),
  ('email', 'object_id', 'contact', 'contact_id', 1),
  ('invoice_detail', 'invoice_id', 'invoice', 'invoice_id', NULL),
  ('invoice_detail', 'object_id', 'invoice', 'invoice_id', 71),
  ('sm_bill', 'invoice_id', 'invoice', 'invoice_id', NULL),
  ('sm_bill', 'tenant_id', 'tenant', 'tenant_id', NULL),
  ('subscription_invoice_detail', 'invoice_detail_id', 'invoice_detail', 'invoice_detail_id', NULL),
  ('subscription_invoice_detail', 'invoice_id', 'invoice', 'invoice_id', NULL)),
walk(dependent, child_col, parent, depth) AS (
  SELECT child, child_col, parent, 1 FROM links WHERE parent = 'contact'
  UNION ALL
  SELECT l.child, l.child_col, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.parent = w.dependent WHERE w.depth < 5
)
SELECT dependent, child_col, parent, CAST(depth AS INTEGER) AS depth FROM walk
