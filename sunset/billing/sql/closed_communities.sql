-- Closed or ZY-named contacts not updated for seven years.
SELECT c.contact_id, c.contact_type_id, c.contact_name, c.last_updated_on,
  CASE WHEN c.contact_type_id = 3 AND coalesce(upper(left(c.contact_name, 2)) = 'ZY', false) THEN 'BOTH' WHEN c.contact_type_id = 3 THEN 'CLOSED' ELSE 'ZY' END AS marker
FROM (SELECT c.* FROM contact c WHERE c.contact_type_id IN (1, 2, 3) AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND (c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY')) c
