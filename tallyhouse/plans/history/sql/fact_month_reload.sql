WITH fresh AS (
    SELECT * FROM booked WHERE transaction_date >= '2024-10-01' AND transaction_date < '2025-01-01'
)
SELECT transaction_id, analytic_account_number, transaction_date::DATE AS transaction_date, transaction_type, amount,
       true AS reloaded
FROM fresh
UNION ALL
SELECT transaction_id, analytic_account_number, transaction_date::DATE, transaction_type, amount, false
FROM postings_at_run ANTI JOIN fresh USING (transaction_id)
WHERE run_at = '2025-01-01' AND is_loadable AND (transaction_date < '2024-10-01' OR transaction_date >= '2025-01-01')
