WITH tried AS (
    SELECT 'new_ids' AS load_name, * FROM postings_at_run
    UNION ALL BY NAME
    SELECT 'incremental' AS load_name, * FROM postings_at_run WHERE created_at >= watermark OR updated_at >= watermark
    UNION ALL BY NAME
    SELECT 'initial' AS load_name, TIMESTAMP '2025-04-01' AS run_at, *,
           transaction_id IN (SELECT transaction_id FROM booked) AS is_loadable
    FROM latest_postings WHERE transaction_date IS NULL OR transaction_date >= '2023-04-01'
)
SELECT load_name, run_at, transaction_id, analytic_account_number, amount, transaction_date, transaction_type,
       CASE WHEN transaction_date IS NULL THEN 'no_date'
            WHEN transaction_type IS NULL THEN 'no_type'
            ELSE 'unknown_account' END AS reason
FROM tried
QUALIFY NOT bool_or(is_loadable) OVER (PARTITION BY load_name, transaction_id ORDER BY run_at)
