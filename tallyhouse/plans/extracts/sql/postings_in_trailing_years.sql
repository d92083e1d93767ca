SELECT * FROM postings WHERE transaction_date >= '2023-04-01'
