-- Readings with 100000 <= reading_id <= min(400000, cutoff).
SELECT r.reading_id, r.guid, r.logical_unit_id, r.reading_date, r.date_imported, r.read_value
FROM reading r
WHERE r.reading_id BETWEEN 100000 AND 400000
  AND r.reading_id <= (SELECT coalesce(max(reading_id), 0) FROM reading
                       WHERE date_imported < TIMESTAMP '2024-01-01 00:00:00')
