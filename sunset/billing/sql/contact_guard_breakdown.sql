WITH movers AS (
    SELECT DISTINCT c.contact_id
    FROM contact c JOIN tenant t ON t.contact_id = c.contact_id
    WHERE t.to_date <> TIMESTAMP '0001-01-01' AND t.to_date < TIMESTAMP '2019-01-01'
), protecting AS (
    SELECT contact_id, 'tenancy' AS guard, nullif(to_date, TIMESTAMP '0001-01-01') AS d
    FROM tenant WHERE to_date IS NULL OR to_date = TIMESTAMP '0001-01-01' OR to_date >= TIMESTAMP '2019-01-01'
    UNION ALL SELECT object_id, 'invoice', invoice_date FROM invoice WHERE object_type_id = 1 AND invoice_date >= TIMESTAMP '2019-01-01'
    UNION ALL SELECT object_id, 'journal_entry', journal_entry_date FROM journal_entry WHERE object_type_id = 1 AND journal_entry_date >= TIMESTAMP '2019-01-01'
    UNION ALL SELECT object_id, 'email', email_date FROM email WHERE object_type_id = 1 AND email_date >= TIMESTAMP '2019-01-01'
    UNION ALL SELECT object_id, 'note', last_updated_on FROM note WHERE object_type_id = 94 AND last_updated_on >= TIMESTAMP '2019-01-01'
)
SELECT contact_id, guard, count(*) AS protecting_rows, max(d) AS last_date
FROM protecting JOIN movers USING (contact_id)
GROUP BY contact_id, guard
