SELECT transaction_id, analytic_account_number, transaction_date::DATE AS posting_day, amount, 1 AS transaction_count
FROM postings
