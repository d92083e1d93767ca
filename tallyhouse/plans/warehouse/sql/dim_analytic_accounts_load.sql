SELECT analytic_account_key, analytic_account_number, organization_id, synthetic_account_number, balance,
       created_at, updated_at, loaded_at
FROM accounts_at_run JOIN account_keys USING (analytic_account_number)
WHERE run_at = loaded_at
