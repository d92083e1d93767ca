SELECT analytic_account_number, balance, DATE '2025-04-01' AS load_date, TIMESTAMP '2025-04-01' AS last_updated
FROM latest_accounts
