WITH mentions AS (
    SELECT analytic_account_number, arrived_at, true AS inferred FROM postings
    UNION ALL SELECT analytic_account_number, arrived_at, false FROM analytic_accounts
), first_seen AS (
    SELECT * FROM mentions JOIN runs ON arrived_at < run_at WHERE analytic_account_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY analytic_account_number ORDER BY run_at, inferred) = 1
)
SELECT analytic_account_number, row_number() OVER (ORDER BY run_at, analytic_account_number) AS analytic_account_key,
       run_at AS assigned_at, inferred
FROM first_seen
