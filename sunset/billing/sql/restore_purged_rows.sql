-- Restoring a reading purge gives back the input readings exactly.
SELECT reading_id, guid, logical_unit_id, reading_date, date_imported, read_value FROM reading
