SELECT payment_id, loan_id::VARCHAR AS loan_number, payment_date::TIMESTAMP AS paid_at,
       try_cast(round(amount, 2) AS DECIMAL(15, 2)) AS amount, created_at::DATE AS entry_date,
       try_cast(loan_id AS INTEGER) AS loan_key, date_trunc('month', payment_date)::DATE AS period_start,
       coalesce(updated_at, TIMESTAMP '1970-01-01') AS changed_at
FROM payments
