-- Contacts at or below the contact cutoff updated within seven years.
WITH cut AS (SELECT coalesce(max(contact_id), 0) AS cutoff_id FROM (SELECT c.* FROM contact c WHERE c.contact_type_id IN (1, 2, 3) AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND (c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY')) s)
SELECT cut.cutoff_id, count(c.contact_id) AS recent_below, cut.cutoff_id = 0 OR count(c.contact_id) = 0 AS is_safe
FROM cut LEFT JOIN contact c ON c.contact_id <= cut.cutoff_id AND c.last_updated_on >= TIMESTAMP '2019-01-01'
GROUP BY cut.cutoff_id
