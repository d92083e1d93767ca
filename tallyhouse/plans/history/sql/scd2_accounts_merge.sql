WITH states AS (
    SELECT *, (organization_id, synthetic_account_number, balance) AS state,
           coalesce(updated_at, created_at) AS valid_from
    FROM analytic_accounts
    WHERE analytic_account_number IS NOT NULL AND valid_from IS NOT NULL AND arrived_at < '2025-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY analytic_account_number, valid_from
        ORDER BY arrived_at DESC, organization_id DESC, synthetic_account_number DESC, balance DESC) = 1
), openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY analytic_account_number ORDER BY valid_from)
)
SELECT analytic_account_number, valid_from,
       lead(valid_from) OVER (PARTITION BY analytic_account_number ORDER BY valid_from) AS valid_to,
       organization_id, synthetic_account_number, balance
FROM openings
