SELECT 'postings' AS table_name, 'analytic_account_number' AS column_name,
       analytic_account_number AS missing_value, count(*) AS row_count
FROM postings ANTI JOIN analytic_accounts USING (analytic_account_number) GROUP BY analytic_account_number
UNION ALL
SELECT 'analytic_accounts', 'organization_id', organization_id::VARCHAR, count(*)
FROM analytic_accounts ANTI JOIN organizations USING (organization_id) GROUP BY organization_id
UNION ALL
SELECT 'analytic_accounts', 'synthetic_account_number', synthetic_account_number, count(*)
FROM analytic_accounts ANTI JOIN synthetic_accounts USING (synthetic_account_number) GROUP BY synthetic_account_number
UNION ALL
SELECT 'payments', 'loan_id', loan_id::VARCHAR, count(*) FROM payments ANTI JOIN loans USING (loan_id) GROUP BY loan_id
