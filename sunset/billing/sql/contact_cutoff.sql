-- Contact cutoff from Closed or ZY contacts, its double-counting estimate and check.
WITH cut AS (SELECT coalesce(max(contact_id), 0) AS cutoff_id FROM (SELECT c.* FROM contact c WHERE c.contact_type_id IN (1, 2, 3) AND c.last_updated_on < TIMESTAMP '2019-01-01'
    AND (c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY')) s),
est AS (SELECT count(*) FILTER (WHERE c.last_updated_on < TIMESTAMP '2019-01-01' AND c.contact_type_id = 3)
             + count(*) FILTER (WHERE c.last_updated_on < TIMESTAMP '2019-01-01' AND upper(left(c.contact_name, 2)) = 'ZY') AS estimate,
             count(*) AS total FROM contact c),
v AS (SELECT count(*) AS violators FROM contact c, cut WHERE c.contact_id <= cut.cutoff_id AND c.last_updated_on >= TIMESTAMP '2019-01-01')
SELECT cut.cutoff_id, est.estimate, CASE WHEN est.total = 0 THEN NULL ELSE round(est.estimate * 100.0 / est.total, 2) END AS pct,
       v.violators, cut.cutoff_id = 0 OR v.violators = 0 AS is_safe
FROM cut, est, v
