-- The 50 most recently updated contacts at or below the contact cutoff.
WITH cut AS (SELECT coalesce(max(contact_id), 0) AS cutoff_id FROM (SELECT c.* FROM contact c WHERE c.contact_type_id IN (1, 2, 3) AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND (c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY')) s)
SELECT c.contact_id, c.contact_name,
       CASE c.contact_type_id WHEN 1 THEN 'Client' WHEN 2 THEN 'Prospect' WHEN 3 THEN 'Closed' END AS contact_type,
       c.last_updated_on, CAST(date_diff('day', CAST(c.last_updated_on AS DATE), DATE '2026-01-01') AS INTEGER) AS days_since_update
FROM contact c, cut WHERE c.contact_id <= cut.cutoff_id AND c.last_updated_on >= TIMESTAMP '2019-01-01'
ORDER BY c.last_updated_on DESC, c.contact_id LIMIT 50
