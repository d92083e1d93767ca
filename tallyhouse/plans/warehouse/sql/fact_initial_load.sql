WITH numbers AS (
    SELECT analytic_account_number, row_number() OVER (ORDER BY analytic_account_number) AS analytic_account_key
    FROM latest_accounts
), types AS (
    SELECT transaction_type, row_number() OVER (ORDER BY transaction_type) AS transaction_type_key
    FROM postings WHERE transaction_type IS NOT NULL GROUP BY transaction_type
)
SELECT transaction_id, analytic_account_key, analytic_account_number, transaction_date::DATE AS transaction_date,
       transaction_type_key, transaction_type, amount, 1 AS transaction_count, created_at, updated_at
FROM booked JOIN numbers USING (analytic_account_number) JOIN types USING (transaction_type)
WHERE booked.transaction_date >= '2023-04-01'
