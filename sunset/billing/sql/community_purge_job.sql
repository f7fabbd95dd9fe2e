-- Rows the community purge deletes per table.
WITH ck AS (SELECT c.contact_id FROM contact c WHERE c.object_type_id = 49 AND (c.contact_type_id = 3 OR starts_with(c.contact_name, 'ZY'))
    AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND NOT EXISTS (SELECT 1 FROM tenant t WHERE t.object_type_id = 49 AND t.object_id = c.contact_id
      AND (t.to_date IS NULL OR t.to_date = TIMESTAMP '0001-01-01' OR t.to_date >= TIMESTAMP '2019-01-01'))),
c_contact AS (SELECT contact_id AS k FROM ck),
c_tenant AS (SELECT tenant_id AS k FROM tenant WHERE object_type_id = 49 AND object_id IN (SELECT contact_id FROM ck)),
c_note AS (SELECT note_id AS k FROM note WHERE object_type_id = 49 AND object_id IN (SELECT contact_id FROM ck)),
c_email AS (SELECT email_id AS k FROM email WHERE object_type_id = 49 AND object_id IN (SELECT contact_id FROM ck))
SELECT 'contact' AS table_name, (SELECT count(*) FROM contact) AS rows_before, (SELECT count(*) FROM contact WHERE contact_id IN (SELECT k FROM c_contact)) AS rows_deleted,
  (SELECT count(*) FROM contact) - (SELECT count(*) FROM contact WHERE contact_id IN (SELECT k FROM c_contact)) AS rows_after
UNION ALL
SELECT 'tenant' AS table_name, (SELECT count(*) FROM tenant) AS rows_before, (SELECT count(*) FROM tenant WHERE tenant_id IN (SELECT k FROM c_tenant)) AS rows_deleted,
  (SELECT count(*) FROM tenant) - (SELECT count(*) FROM tenant WHERE tenant_id IN (SELECT k FROM c_tenant)) AS rows_after
UNION ALL
SELECT 'note' AS table_name, (SELECT count(*) FROM note) AS rows_before, (SELECT count(*) FROM note WHERE note_id IN (SELECT k FROM c_note)) AS rows_deleted,
  (SELECT count(*) FROM note) - (SELECT count(*) FROM note WHERE note_id IN (SELECT k FROM c_note)) AS rows_after
UNION ALL
SELECT 'email' AS table_name, (SELECT count(*) FROM email) AS rows_before, (SELECT count(*) FROM email WHERE email_id IN (SELECT k FROM c_email)) AS rows_deleted,
  (SELECT count(*) FROM email) - (SELECT count(*) FROM email WHERE email_id IN (SELECT k FROM c_email)) AS rows_after
