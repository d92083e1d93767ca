SELECT transaction_id, analytic_account_number, transaction_date::DATE AS transaction_date, transaction_type, amount,
       CASE WHEN year(transaction_date) = 2024 THEN date_trunc('month', transaction_date)::DATE END AS partition_month
FROM booked
