WITH states AS (
    SELECT *, (is_loadable, analytic_account_number, transaction_date::DATE, transaction_type, amount) AS state
    FROM postings_at_run
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY run_at)
)
SELECT transaction_id, analytic_account_number, transaction_date::DATE AS transaction_date, transaction_type, amount,
       run_at AS merged_at
FROM changes
QUALIFY is_loadable AND run_at = max(run_at) OVER (PARTITION BY transaction_id)
