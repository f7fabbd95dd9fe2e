-- Contacts per listed type, unused types with zero.
WITH types(contact_type_id, contact_type) AS (VALUES (1, 'Client'), (2, 'Prospect'), (3, 'Closed'))
SELECT t.contact_type_id, t.contact_type, count(c.contact_id) AS contact_count
FROM types t LEFT JOIN contact c ON c.contact_type_id = t.contact_type_id
GROUP BY t.contact_type_id, t.contact_type ORDER BY contact_count DESC, t.contact_type_id
