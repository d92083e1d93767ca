SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, arrived_at DESC) = 1 AS is_latest
FROM (SELECT DISTINCT * FROM postings)
QUALIFY is_latest OR arrived_at >= '2025-01-01'
