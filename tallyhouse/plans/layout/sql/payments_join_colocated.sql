SELECT p.*, l.loan_id AS loan_loan_id, customer_id, product_id, l.amount AS loan_amount, start_date, end_date, status,
       l.created_at AS loan_created_at, l.updated_at AS loan_updated_at
FROM payments p JOIN loans l ON l.loan_id = p.loan_id
