-- Per listed type, contacts not updated for seven years.
WITH types(contact_type_id, contact_type) AS (VALUES (1, 'Client'), (2, 'Prospect'), (3, 'Closed'))
SELECT t.contact_type_id, t.contact_type, count(*) AS old_contacts,
       min(c.last_updated_on) AS oldest_update, max(c.last_updated_on) AS newest_update
FROM contact c JOIN types t ON t.contact_type_id = c.contact_type_id
WHERE c.last_updated_on < TIMESTAMP '2019-01-01'
GROUP BY t.contact_type_id, t.contact_type ORDER BY old_contacts DESC
