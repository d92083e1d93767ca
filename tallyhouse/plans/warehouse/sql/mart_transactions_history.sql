WITH starts (run_at) AS (
    VALUES (TIMESTAMP '2024-07-01'), (TIMESTAMP '2024-12-31 12:00:00'), (TIMESTAMP '2024-12-31 18:00:00'),
           (TIMESTAMP '2025-04-01')
), numbers AS (
    SELECT row_number() OVER (ORDER BY min(run_at), analytic_account_number) AS analytic_account_key,
           analytic_account_number, min(run_at) AS known_at
    FROM analytic_accounts JOIN starts ON arrived_at < run_at
    WHERE analytic_account_number IS NOT NULL GROUP BY analytic_account_number
), types AS (
    SELECT row_number() OVER (ORDER BY min(run_at), transaction_type) AS transaction_type_key, transaction_type
    FROM postings JOIN starts ON arrived_at < run_at WHERE transaction_type IS NOT NULL GROUP BY transaction_type
), newest AS (
    SELECT *, run_at::DATE AS load_date, greatest(created_at, updated_at) AS changed_at
    FROM postings JOIN starts ON arrived_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, transaction_id ORDER BY updated_at DESC, arrived_at DESC) = 1
), loadable AS (
    SELECT * FROM newest JOIN numbers USING (analytic_account_number) JOIN types USING (transaction_type)
    WHERE known_at <= run_at AND transaction_date IS NOT NULL
), run_1 AS (
    SELECT * FROM loadable WHERE run_at = '2024-07-01' AND changed_at >= '1970-01-01'
), run_2 AS (
    FROM run_1 UNION ALL FROM loadable
    WHERE run_at = '2024-12-31 12:00:00' AND changed_at >= (SELECT coalesce(max(load_date), '1970-01-01') FROM run_1)
), run_3 AS (
    FROM run_2 UNION ALL FROM loadable
    WHERE run_at = '2024-12-31 18:00:00' AND changed_at >= (SELECT coalesce(max(load_date), '1970-01-01') FROM run_2)
), run_4 AS (
    FROM run_3 UNION ALL FROM loadable
    WHERE run_at = '2025-04-01' AND changed_at >= (SELECT coalesce(max(load_date), '1970-01-01') FROM run_3)
)
SELECT transaction_id, analytic_account_key, analytic_account_number, transaction_date::DATE AS transaction_date,
       transaction_type_key, transaction_type, amount, load_date, load_date AS update_date
FROM run_4
QUALIFY run_at = max(run_at) OVER (PARTITION BY transaction_id, load_date)
