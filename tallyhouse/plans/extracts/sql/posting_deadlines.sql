SELECT transaction_id, transaction_date + INTERVAL 14 DAY AS lookback_ends_at,
       transaction_date + INTERVAL 2 YEAR AS window_ends_at,
       (epoch_us(created_at) - epoch_us(transaction_date)) / 1000000 AS entry_delay_seconds
FROM postings
