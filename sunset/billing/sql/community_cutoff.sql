-- Highest id and count of deletable communities.
SELECT coalesce(max(contact_id), 0) AS cutoff_id, TIMESTAMP '2019-01-01' AS cutoff_date, count(*) AS candidates
FROM (SELECT c.* FROM (SELECT c.* FROM contact c WHERE c.contact_type_id IN (1, 2, 3) AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND (c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY')) c WHERE NOT EXISTS (SELECT 1 FROM tenant t WHERE t.object_type_id = 49
    AND t.object_id = c.contact_id AND (t.to_date IS NULL OR t.to_date >= TIMESTAMP '2019-01-01'))) d
