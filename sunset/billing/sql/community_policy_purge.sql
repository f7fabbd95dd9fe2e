-- Rows per table before and after retired communities go that no tenancy, recent batch or legal hold keeps.
WITH gone AS (
    SELECT contact_id
    FROM contact c
    WHERE object_type_id = 49
      AND (contact_type_id = 3 OR contact_name LIKE 'ZY%')
      AND last_updated_on < TIMESTAMP '2019-01-01'
      AND NOT EXISTS (
          SELECT 1 FROM tenant t
          WHERE t.object_type_id = 49 AND t.object_id = c.contact_id
            AND (t.to_date IS NULL OR t.to_date = TIMESTAMP '0001-01-01' OR t.to_date >= TIMESTAMP '2019-01-01'))
      AND NOT EXISTS (
          SELECT 1 FROM contact_batch b
          WHERE b.contact_id = c.contact_id AND b.batch_created_date >= TIMESTAMP '2019-01-01')
      AND NOT EXISTS (
          SELECT 1 FROM community_logical_unit_attribute a
          WHERE a.logical_unit_id = c.object_id AND a.logical_unit_attribute_type ILIKE 'legal hold' AND a.val_integer = 1)
),
flags AS (
    SELECT 'contact' AS table_name, contact_id IN (FROM gone) AS deleted FROM contact
    UNION ALL SELECT 'tenant', object_type_id = 49 AND object_id IN (FROM gone) FROM tenant
    UNION ALL SELECT 'contact_batch', contact_id IN (FROM gone) FROM contact_batch
    UNION ALL SELECT 'community_logical_unit_attribute', FALSE FROM community_logical_unit_attribute
    UNION ALL SELECT 'note', object_type_id = 49 AND object_id IN (FROM gone) FROM note
    UNION ALL SELECT 'email', object_type_id = 49 AND object_id IN (FROM gone) FROM email
    UNION ALL SELECT 'email_attachment', email_id IN (
        SELECT email_id FROM email WHERE object_type_id = 49 AND object_id IN (FROM gone)) FROM email_attachment
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       count(*) - count(*) FILTER (deleted) AS rows_after
FROM flags
GROUP BY table_name
