SELECT DISTINCT * EXCLUDE (arrived_at) FROM analytic_accounts
