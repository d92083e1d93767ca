SELECT min(transaction_date)::DATE AS first_date, max(transaction_date)::DATE AS last_date, count(*) AS posting_count
FROM latest_postings
WHERE transaction_date <= (SELECT min(transaction_date) + INTERVAL 2 YEAR FROM latest_postings)
