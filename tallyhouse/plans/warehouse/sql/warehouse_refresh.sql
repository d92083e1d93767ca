WITH totals (layer, table_name, row_count, total) AS (
    SELECT 'staging', 'postings', count(*), sum(amount) FROM staged_postings
    UNION ALL SELECT 'staging', 'analytic_accounts', count(*), sum(balance) FROM staged_accounts
    UNION ALL SELECT 'staging', 'synthetic_accounts', count(*), NULL FROM staged_ledger_accounts
    UNION ALL SELECT 'staging', 'organizations', count(*), NULL FROM staged_organizations
    UNION ALL SELECT 'core', 'analytic_accounts', count(*), sum(balance)
              FROM refreshed_members WHERE run_at = '2025-04-01'
    UNION ALL SELECT 'core', 'synthetic_accounts', count(DISTINCT synthetic_account_number), NULL
              FROM staged_ledger_accounts
    UNION ALL SELECT 'core', 'organizations', count(DISTINCT organization_id), NULL FROM staged_organizations
    UNION ALL SELECT 'core', 'transaction_types', count(DISTINCT transaction_type), NULL FROM staged_postings
    UNION ALL SELECT 'core', 'fact_transactions', count(*), sum(amount) FROM refreshed_fact
    UNION ALL SELECT 'mart', 'organization_balances', count(*), sum(balance)
              FROM (FROM refreshed_balances QUALIFY run_at = max(run_at) OVER (PARTITION BY organization_id))
    UNION ALL SELECT 'mart', 'transactions_history', count(*), sum(amount) FROM refreshed_history_3
)
SELECT layer, table_name, row_count, total::DECIMAL(25, 2) AS total FROM totals
