WITH checks (table_name, key_columns) AS (
    VALUES ('postings', 'transaction_id'), ('postings', 'transaction_id,updated_at'),
           ('analytic_accounts', 'analytic_account_number'), ('synthetic_accounts', 'synthetic_account_number'),
           ('organizations', 'organization_id'), ('loans', 'loan_id'), ('payments', 'payment_id')
), keys (table_name, key_columns, is_null, copies, variants) AS (
    SELECT 'postings', 'transaction_id', transaction_id IS NULL, count(*), count(DISTINCT t)
    FROM postings t GROUP BY transaction_id
    UNION ALL
    SELECT 'postings', 'transaction_id,updated_at', transaction_id IS NULL OR updated_at IS NULL,
           count(*), count(DISTINCT t)
    FROM postings t GROUP BY transaction_id, updated_at
    UNION ALL
    SELECT 'analytic_accounts', 'analytic_account_number', analytic_account_number IS NULL, count(*), count(DISTINCT t)
    FROM analytic_accounts t GROUP BY analytic_account_number
    UNION ALL
    SELECT 'synthetic_accounts', 'synthetic_account_number', synthetic_account_number IS NULL,
           count(*), count(DISTINCT t)
    FROM synthetic_accounts t GROUP BY synthetic_account_number
    UNION ALL
    SELECT 'organizations', 'organization_id', organization_id IS NULL, count(*), count(DISTINCT t)
    FROM organizations t GROUP BY organization_id
    UNION ALL
    SELECT 'loans', 'loan_id', loan_id IS NULL, count(*), count(DISTINCT t) FROM loans t GROUP BY loan_id
    UNION ALL
    SELECT 'payments', 'payment_id', payment_id IS NULL, count(*), count(DISTINCT t) FROM payments t GROUP BY payment_id
)
SELECT table_name, key_columns, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (is_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT is_null AND copies > 1) AS repeated_keys,
       coalesce(sum(copies - 1) FILTER (NOT is_null), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (NOT is_null AND variants > 1) AS conflicting_keys
FROM checks LEFT JOIN keys USING (table_name, key_columns)
GROUP BY table_name, key_columns
