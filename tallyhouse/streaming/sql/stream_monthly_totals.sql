SELECT analytic_account_number, date_trunc('month', transaction_date)::DATE AS transaction_month,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS transaction_count
FROM latest_postings WHERE analytic_account_number IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
