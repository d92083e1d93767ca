WITH numbers AS (
    SELECT analytic_account_number, row_number() OVER (ORDER BY analytic_account_number) AS analytic_account_key
    FROM analytic_accounts WHERE analytic_account_number IS NOT NULL GROUP BY analytic_account_number
), types AS (
    SELECT transaction_type, row_number() OVER (ORDER BY transaction_type) AS transaction_type_key
    FROM postings WHERE transaction_type IS NOT NULL GROUP BY transaction_type
)
SELECT transaction_id, analytic_account_key, transaction_type_key,
       CASE WHEN transaction_date IS NULL THEN 'no_date'
            WHEN transaction_type IS NULL THEN 'no_type'
            WHEN analytic_account_key IS NULL THEN 'unknown_account'
            WHEN transaction_type_key IS NULL THEN 'unknown_type' END AS skip_reason
FROM latest_postings
LEFT JOIN numbers USING (analytic_account_number)
LEFT JOIN types USING (transaction_type)
