WITH states AS (
    SELECT *, (organization_id, synthetic_account_number, balance) AS state FROM account_states
), openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY analytic_account_number ORDER BY valid_from)
)
SELECT analytic_account_number, valid_from,
       lead(valid_from) OVER (PARTITION BY analytic_account_number ORDER BY valid_from) AS valid_to,
       organization_id, synthetic_account_number, balance
FROM openings
