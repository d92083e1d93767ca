WITH fact AS (
    SELECT * FROM postings_at_run WHERE is_loadable
    QUALIFY run_at = min(run_at) OVER (PARTITION BY transaction_id)
)
SELECT analytic_account_number, date_trunc('month', transaction_date)::DATE AS transaction_month,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS transaction_count,
       min(run_at)::DATE AS load_date, max(run_at)::DATE AS update_date
FROM fact GROUP BY ALL
