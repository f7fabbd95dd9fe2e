-- Per moved-out contact: latest move-out, journal entry through its invoices, and note.
WITH m AS (
  SELECT contact_id, max(to_date) AS last_move_out FROM tenant
  WHERE to_date IS NOT NULL AND to_date <> TIMESTAMP '0001-01-01' AND to_date < TIMESTAMP '2026-01-01'
  GROUP BY contact_id
), j AS (
  SELECT i.object_id AS cid, max(je.journal_entry_date) AS last_journal
  FROM invoice i JOIN journal_entry je ON je.journal_entry_id = i.journal_entry_id
  WHERE i.object_type_id = 1 GROUP BY i.object_id
), n AS (
  SELECT object_id AS cid, max(last_updated_on) AS last_note FROM note WHERE object_type_id = 94 GROUP BY object_id
)
SELECT m.contact_id, m.last_move_out, j.last_journal, n.last_note,
       greatest(coalesce(m.last_move_out, TIMESTAMP '1970-01-01'), coalesce(j.last_journal, TIMESTAMP '1970-01-01'),
                coalesce(n.last_note, TIMESTAMP '1970-01-01')) AS last_activity,
       greatest(coalesce(m.last_move_out, TIMESTAMP '1970-01-01'), coalesce(j.last_journal, TIMESTAMP '1970-01-01'),
                coalesce(n.last_note, TIMESTAMP '1970-01-01')) < TIMESTAMP '2019-01-01' AS is_stale
FROM m LEFT JOIN j ON j.cid = m.contact_id LEFT JOIN n ON n.cid = m.contact_id
