WITH by_type AS (
    SELECT date_trunc('month', transaction_date)::DATE AS transaction_month, transaction_type,
           count(*) AS posting_count, sum(amount)::DECIMAL(25, 2) AS total_amount
    FROM booked GROUP BY ALL
)
SELECT *, total_amount::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY transaction_month), 0)::DOUBLE AS share
FROM by_type
