WITH cleaned AS (
    SELECT transaction_id,
           nullif(regexp_replace(analytic_account_number, '[ -]', '', 'g'), '') AS analytic_account_number,
           amount, transaction_date,
           coalesce(nullif(translate(trim(transaction_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS transaction_type,
           nullif(trim(regexp_replace(description, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS description,
           coalesce(updated_at, created_at) AS updated_at
    FROM latest_postings
)
SELECT *,
       CASE WHEN analytic_account_number IS NULL THEN 'no_account'
            WHEN NOT regexp_full_match(analytic_account_number, '[0-9]{20}') THEN 'bad_account'
            WHEN transaction_date IS NULL THEN 'no_date' END AS reject_reason
FROM cleaned
