SELECT transaction_id, analytic_account_key, analytic_account_number, transaction_date::DATE AS transaction_date,
       transaction_type_key, transaction_type, amount, 1 AS transaction_count, created_at, updated_at,
       run_at AS loaded_at
FROM postings_at_run JOIN account_keys USING (analytic_account_number) JOIN type_keys USING (transaction_type)
WHERE is_loadable AND (created_at >= watermark OR updated_at >= watermark)
QUALIFY run_at = min(run_at) OVER (PARTITION BY transaction_id)
