SELECT 'logical_unit_hierarchy' AS relationship_type, count(*) AS child_units,
       count(DISTINCT logical_unit_parent_id) AS parent_units,
       min(logical_unit_id) AS min_child_id, max(logical_unit_id) AS max_child_id
FROM community_logical_unit WHERE logical_unit_parent_id IS NOT NULL
