SELECT transaction_id, arrived_at, md5(description) AS description_md5 FROM postings
