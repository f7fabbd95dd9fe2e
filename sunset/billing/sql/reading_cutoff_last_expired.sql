-- Highest reading id imported before the two-year limit, inclusive.
SELECT coalesce(max(reading_id), 0) AS cutoff_id, true AS inclusive,
       TIMESTAMP '2024-01-01 00:00:00' AS cutoff_date, count(*) AS candidates
FROM reading WHERE date_imported < TIMESTAMP '2024-01-01 00:00:00'
