WITH versions AS (
    SELECT *, count(*) AS deliveries FROM postings GROUP BY ALL
)
SELECT time_bucket(INTERVAL 6 HOUR, arrived_at) AS window_start, sum(deliveries)::BIGINT AS delivered_rows,
       count(*) AS version_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
       count(*) FILTER (transaction_date < arrived_at - INTERVAL 24 HOUR) AS late_versions
FROM versions GROUP BY window_start
