WITH RECURSIVE tree(root, unit) AS (
  SELECT DISTINCT object_id, object_id FROM contact WHERE object_type_id = 49 AND object_id IS NOT NULL
  UNION
  SELECT t.root, u.logical_unit_id FROM tree t JOIN community_logical_unit u ON u.logical_unit_parent_id = t.unit
), held AS (
  SELECT DISTINCT logical_unit_id AS unit FROM community_logical_unit_attribute
  WHERE lower(logical_unit_attribute_type) = 'legal hold' AND val_integer = 1
), r AS (SELECT logical_unit_id AS unit, count(*) AS n, max(date_imported) AS last_import FROM reading GROUP BY 1),
b AS (SELECT logical_unit_id AS unit, count(*) AS n FROM sm_bill WHERE logical_unit_id IS NOT NULL GROUP BY 1),
per_root AS (
  SELECT root, count(*) AS units, count(held.unit) AS held_units, coalesce(sum(r.n), 0) AS readings,
         max(r.last_import) AS last_import, coalesce(sum(b.n), 0) AS bills
  FROM tree LEFT JOIN held USING (unit) LEFT JOIN r USING (unit) LEFT JOIN b USING (unit) GROUP BY root
)
SELECT contact_id, coalesce(units, 0) AS units, coalesce(held_units, 0) AS held_units,
       coalesce(readings, 0) AS readings, last_import, coalesce(bills, 0) AS bills
FROM contact LEFT JOIN per_root ON object_id = root WHERE object_type_id = 49
