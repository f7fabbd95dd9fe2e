-- Per known-type contact, counts of rows depending on it.
SELECT c.contact_id, c.contact_name,
       CASE c.contact_type_id WHEN 1 THEN 'Client' WHEN 2 THEN 'Prospect' WHEN 3 THEN 'Closed' END AS contact_type,
       (SELECT count(*) FROM tenant t WHERE t.contact_id = c.contact_id) AS tenancies,
       (SELECT count(*) FROM tenant t WHERE t.object_type_id = 49 AND t.object_id = c.contact_id) AS community_tenancies,
       (SELECT count(*) FROM invoice i WHERE i.object_type_id = 1 AND i.object_id = c.contact_id) AS invoices,
       (SELECT count(*) FROM journal_entry j WHERE j.object_type_id = 1 AND j.object_id = c.contact_id) AS journal_entries,
       (SELECT count(*) FROM note n WHERE n.object_type_id = 1 AND n.object_id = c.contact_id) AS notes,
       (SELECT count(*) FROM email e WHERE e.object_type_id = 1 AND e.object_id = c.contact_id) AS emails
FROM contact c WHERE c.contact_type_id IN (1, 2, 3)
