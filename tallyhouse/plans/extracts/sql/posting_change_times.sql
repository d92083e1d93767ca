SELECT transaction_id, arrived_at, coalesce(updated_at, created_at, TIMESTAMP '1970-01-01') AS changed_at FROM postings
