-- Reading and contact cutoffs with estimates, verdicts and the overall status.
WITH rb AS (
  SELECT min(reading_id) FILTER (WHERE date_imported >= TIMESTAMP '2024-01-01') AS first_recent, max(reading_id) AS top FROM reading
), r AS (
  SELECT 'reading' AS entry, coalesce(first_recent, coalesce(top, 0) + 1) AS cutoff_id, TIMESTAMP '2024-01-01' AS cutoff_date,
         CASE WHEN first_recent IS NULL THEN 0 ELSE (SELECT count(*) FROM reading x WHERE x.reading_id < rb.first_recent) END AS estimated_deletions,
         true AS is_safe
  FROM rb
), cut AS (
  SELECT coalesce(max(contact_id), 0) AS cutoff_id FROM contact c WHERE c.contact_type_id IN (1, 2, 3)
    AND c.last_updated_on < TIMESTAMP '2019-01-01' AND (c.contact_type_id = 3 OR upper(left(c.contact_name, 2)) = 'ZY')
), c AS (
  SELECT 'contact' AS entry, cut.cutoff_id, TIMESTAMP '2019-01-01' AS cutoff_date,
    (SELECT count(*) FILTER (WHERE last_updated_on < TIMESTAMP '2019-01-01' AND contact_type_id = 3)
          + count(*) FILTER (WHERE last_updated_on < TIMESTAMP '2019-01-01' AND upper(left(contact_name, 2)) = 'ZY') FROM contact) AS estimated_deletions,
    cut.cutoff_id = 0 OR (SELECT count(*) FROM contact x WHERE x.contact_id <= cut.cutoff_id AND x.last_updated_on >= TIMESTAMP '2019-01-01') = 0 AS is_safe
  FROM cut
), e AS (SELECT * FROM r UNION ALL SELECT * FROM c)
SELECT entry, cutoff_id, cutoff_date, estimated_deletions, is_safe,
       (SELECT sum(estimated_deletions) FROM e) AS total_deletions,
       CASE WHEN (SELECT bool_and(is_safe) FROM e) THEN 'SAFE' ELSE 'REQUIRES_REVIEW' END AS safety_status
FROM e
