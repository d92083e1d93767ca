WITH compared AS (
    SELECT *, lag(transaction_id) OVER alike AS previous_id,
           coalesce(transaction_date <= lag(transaction_date) OVER alike + INTERVAL 600 SECOND, false) AS is_suspect
    FROM latest_postings
    WHERE analytic_account_number IS NOT NULL AND transaction_type IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW alike AS (
        PARTITION BY analytic_account_number, transaction_type, amount ORDER BY transaction_date, transaction_id)
)
SELECT transaction_id, analytic_account_number, amount, previous_id,
       last_value(CASE WHEN NOT is_suspect THEN transaction_id END IGNORE NULLS) OVER (
           PARTITION BY analytic_account_number, transaction_type, amount ORDER BY transaction_date, transaction_id
       ) AS original_id
FROM compared
QUALIFY is_suspect
