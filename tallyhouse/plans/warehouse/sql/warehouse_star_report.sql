WITH accounts AS (
    SELECT analytic_account_number, organization_id, synthetic_account_number
    FROM refreshed_members WHERE run_at = '2025-04-01'
), ledger_accounts AS (
    SELECT synthetic_account_number, account_type FROM staged_ledger_accounts
    QUALIFY row_number() OVER (
        PARTITION BY synthetic_account_number
        ORDER BY updated_at DESC, arrived_at DESC, description DESC, account_type DESC) = 1
), owners AS (
    SELECT organization_id, organization_name FROM staged_organizations
    QUALIFY row_number() OVER (
        PARTITION BY organization_id ORDER BY updated_at DESC, arrived_at DESC, organization_name DESC) = 1
)
SELECT organization_id, account_type, transaction_type,
       date_trunc('month', transaction_date)::DATE AS transaction_month, organization_name,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS posting_count,
       count(DISTINCT analytic_account_number) AS account_count
FROM refreshed_fact
JOIN accounts USING (analytic_account_number)
LEFT JOIN ledger_accounts USING (synthetic_account_number)
LEFT JOIN owners USING (organization_id)
GROUP BY ALL
