WITH counted (table_name, rule, row_count, found) AS (
    SELECT 'postings', 'not_null', count(*),
           MAP {'transaction_id': count(*) - count(transaction_id), 'amount': count(*) - count(amount),
                'transaction_date': count(*) - count(transaction_date)}
    FROM postings
    UNION ALL
    SELECT 'postings', 'max_length', count(*),
           MAP {'analytic_account_number': count(*) FILTER (length(analytic_account_number) > 255),
                'transaction_type': count(*) FILTER (length(transaction_type) > 255),
                'description': count(*) FILTER (length(description) > 255)}
    FROM postings
    UNION ALL
    SELECT 'analytic_accounts', 'max_length', count(*),
           MAP {'analytic_account_number': count(*) FILTER (length(analytic_account_number) > 255),
                'synthetic_account_number': count(*) FILTER (length(synthetic_account_number) > 255)}
    FROM analytic_accounts
    UNION ALL
    SELECT 'synthetic_accounts', 'max_length', count(*),
           MAP {'synthetic_account_number': count(*) FILTER (length(synthetic_account_number) > 255),
                'description': count(*) FILTER (length(description) > 255),
                'account_type': count(*) FILTER (length(account_type) > 255)}
    FROM synthetic_accounts
    UNION ALL
    SELECT 'organizations', 'max_length', count(*),
           MAP {'organization_name': count(*) FILTER (length(organization_name) > 255),
                'registration_number': count(*) FILTER (length(registration_number) > 255),
                'address': count(*) FILTER (length(address) > 255),
                'contact_info': count(*) FILTER (length(contact_info) > 255)}
    FROM organizations
    UNION ALL
    SELECT 'loans', 'max_length', count(*), MAP {'status': count(*) FILTER (length(status) > 150)} FROM loans
    UNION ALL
    SELECT 'loans', 'money_15_2', count(*),
           MAP {'amount': count(*) FILTER (NOT regexp_full_match(amount::VARCHAR, '-?[0-9]{1,13}\.[0-9]{2}0*'))}
    FROM loans
    UNION ALL
    SELECT 'payments', 'not_null', count(*), MAP {'payment_id': count(*) - count(payment_id)} FROM payments
    UNION ALL
    SELECT 'payments', 'money_15_2', count(*),
           MAP {'amount': count(*) FILTER (NOT regexp_full_match(amount::VARCHAR, '-?[0-9]{1,13}\.[0-9]{2}0*'))}
    FROM payments
)
SELECT table_name, unnest(map_keys(found)) AS column_name, rule, row_count, unnest(map_values(found)) AS violations
FROM counted
