SELECT transaction_id, analytic_account_number, transaction_date::DATE AS transaction_date, transaction_type, amount
FROM booked
