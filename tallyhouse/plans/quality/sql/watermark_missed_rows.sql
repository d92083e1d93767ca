WITH versions AS (
    SELECT DISTINCT transaction_id, arrived_at, time_bucket(INTERVAL 6 HOUR, arrived_at) AS watermark,
           greatest(created_at, updated_at) AS changed_at, coalesce(changed_at < watermark, true) AS is_missed
    FROM postings
)
SELECT transaction_id, arrived_at, watermark, CASE WHEN changed_at IS NULL THEN 'no_time' ELSE 'late' END AS reason,
       (epoch_us(watermark) - epoch_us(changed_at) + 999999) // 1000000 AS overlap_seconds,
       bool_and(is_missed) OVER (PARTITION BY transaction_id) AS posting_lost
FROM versions
QUALIFY is_missed
