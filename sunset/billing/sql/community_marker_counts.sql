-- Old Closed contacts, old ZY-named contacts and their overlap.
SELECT count(*) FILTER (WHERE c.contact_type_id = 3) AS closed_count,
       count(*) FILTER (WHERE upper(left(c.contact_name, 2)) = 'ZY') AS zy_count,
       count(*) FILTER (WHERE c.contact_type_id = 3 AND upper(left(c.contact_name, 2)) = 'ZY') AS both_count,
       count(*) FILTER (WHERE c.contact_type_id = 3) + count(*) FILTER (WHERE upper(left(c.contact_name, 2)) = 'ZY') AS marked_sum,
       count(*) FILTER (WHERE c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY') AS marked_distinct
FROM contact c WHERE c.last_updated_on < TIMESTAMP '2019-01-01'
