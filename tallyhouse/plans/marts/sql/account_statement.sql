SELECT transaction_id, analytic_account_number, transaction_date, row_number() OVER lines AS line_no,
       signed_amount, (sum(signed_amount) OVER lines)::DECIMAL(25, 2) AS running_balance
FROM booked
WINDOW lines AS (PARTITION BY analytic_account_number ORDER BY transaction_date, transaction_id)
