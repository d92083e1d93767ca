WITH delays AS (
    SELECT date_trunc('month', transaction_date)::DATE AS transaction_month,
           floor((epoch_us(coalesce(updated_at, created_at)) - epoch_us(transaction_date)) / 1000000)::BIGINT AS delay
    FROM latest_postings
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_month ORDER BY delay) AS at_or_below,
           count(*) OVER (PARTITION BY transaction_month) AS size
    FROM delays WHERE delay IS NOT NULL
)
SELECT transaction_month, count(*) AS posting_count,
       min(delay) FILTER (2 * at_or_below >= size) AS median_seconds,
       min(delay) FILTER (100 * at_or_below >= 99 * size) AS p99_seconds,
       max(delay) AS max_seconds, count(*) FILTER (delay > 1209600) AS over_14_days
FROM ranked GROUP BY transaction_month
