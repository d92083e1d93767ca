WITH stored (table_name, key_value) AS (
    SELECT 'postings', transaction_id::VARCHAR FROM staged_postings
    UNION ALL SELECT 'fact_transactions', analytic_account_number FROM refreshed_fact
    UNION ALL SELECT 'transactions_history', transaction_id::VARCHAR FROM refreshed_history_3
)
SELECT table_name, key_value, count(*) AS row_count FROM stored GROUP BY ALL
