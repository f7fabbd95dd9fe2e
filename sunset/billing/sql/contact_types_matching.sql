-- Types whose names suggest closed or community contacts.
WITH types(contact_type_id, contact_type) AS (VALUES (1, 'Client'), (2, 'Prospect'), (3, 'Closed')),
counts AS (SELECT t.contact_type_id, t.contact_type, count(c.contact_id) AS contact_count
           FROM types t LEFT JOIN contact c ON c.contact_type_id = t.contact_type_id GROUP BY ALL),
fam(family, frag) AS (VALUES ('closed_like', 'clos'), ('closed_like', 'inact'), ('closed_like', 'term'),
  ('closed_like', 'end'), ('closed_like', 'zy'), ('closed_like', 'dead'), ('closed_like', 'cancel'),
  ('closed_like', 'expir'), ('closed_like', 'suspend'), ('community_like', 'commun'), ('community_like', 'proper'),
  ('community_like', 'build'), ('community_like', 'complex'), ('community_like', 'site'), ('community_like', 'location'))
SELECT DISTINCT f.family, c.contact_type_id, c.contact_type, c.contact_count
FROM counts c JOIN fam f ON contains(lower(c.contact_type), f.frag)
