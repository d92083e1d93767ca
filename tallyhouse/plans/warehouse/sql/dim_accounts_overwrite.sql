WITH states AS (
    SELECT *, (organization_id, synthetic_account_number, balance, created_at, updated_at) AS state
    FROM accounts_at_run
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY analytic_account_number ORDER BY run_at)
)
SELECT analytic_account_key, analytic_account_number, organization_id, synthetic_account_number, balance,
       created_at, updated_at, loaded_at, run_at AS changed_at
FROM changes JOIN account_keys USING (analytic_account_number)
QUALIFY run_at = max(run_at) OVER (PARTITION BY analytic_account_number)
