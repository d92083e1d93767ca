WITH ledger_members AS (
    SELECT * FROM staged_ledger_accounts JOIN runs ON staged_at <= run_at WHERE synthetic_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_at, synthetic_account_number
        ORDER BY updated_at DESC, arrived_at DESC, description DESC, account_type DESC, created_at DESC) = 1
), owners AS (
    SELECT * FROM staged_organizations JOIN runs ON staged_at <= run_at WHERE organization_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_at, organization_id
        ORDER BY updated_at DESC, arrived_at DESC, organization_name DESC, registration_number DESC,
                 address DESC, contact_info DESC, created_at DESC) = 1
), states (layer, table_name, run_at, member, state) AS (
    SELECT 'core', 'analytic_accounts', run_at, analytic_account_number,
           json_array(organization_id, synthetic_account_number, balance::VARCHAR, created_at, updated_at)
    FROM refreshed_members
    UNION ALL SELECT 'core', 'synthetic_accounts', run_at, synthetic_account_number,
                     json_array(description, account_type, created_at, updated_at) FROM ledger_members
    UNION ALL SELECT 'core', 'organizations', run_at, organization_id::VARCHAR,
                     json_array(organization_name, registration_number, address, contact_info, created_at, updated_at)
              FROM owners
    UNION ALL SELECT 'mart', 'organization_balances', run_at, organization_id::VARCHAR, json_array(run_at)
              FROM refreshed_balances
), changes (layer, table_name, run_at, is_insert) AS (
    SELECT layer, table_name, run_at, lag(state) OVER earlier IS NULL FROM states
    WINDOW earlier AS (PARTITION BY table_name, member ORDER BY run_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER earlier
    UNION ALL SELECT 'staging', 'postings', staged_at, true FROM staged_postings
    UNION ALL SELECT 'staging', 'analytic_accounts', staged_at, true FROM staged_accounts
    UNION ALL SELECT 'staging', 'synthetic_accounts', staged_at, true FROM staged_ledger_accounts
    UNION ALL SELECT 'staging', 'organizations', staged_at, true FROM staged_organizations
    UNION ALL SELECT 'core', 'transaction_types', min(staged_at), true FROM staged_postings
              WHERE transaction_type IS NOT NULL GROUP BY transaction_type
    UNION ALL SELECT 'core', 'fact_transactions', run_at, true FROM refreshed_fact
    UNION ALL SELECT 'mart', 'transactions_history', run_at, true FROM refreshed_history_3
), stored (layer, table_name) AS (
    SELECT 'staging', unnest(['postings', 'analytic_accounts', 'synthetic_accounts', 'organizations'])
    UNION ALL SELECT 'core', unnest(['analytic_accounts', 'synthetic_accounts', 'organizations', 'transaction_types',
                                     'fact_transactions'])
    UNION ALL SELECT 'mart', unnest(['organization_balances', 'transactions_history'])
)
SELECT run_at, layer, table_name,
       count(*) FILTER (is_insert) AS rows_inserted, count(*) FILTER (NOT is_insert) AS rows_updated,
       (sum(rows_inserted) OVER (PARTITION BY layer, table_name ORDER BY run_at))::BIGINT AS row_count
FROM (FROM runs, stored) LEFT JOIN changes USING (run_at, layer, table_name)
GROUP BY run_at, layer, table_name
