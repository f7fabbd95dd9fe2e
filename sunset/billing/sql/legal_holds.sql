SELECT DISTINCT logical_unit_id FROM community_logical_unit_attribute
WHERE lower(logical_unit_attribute_type) = 'legal hold' AND val_integer = 1
