SELECT * FROM payments_replica
WHERE payment_id NOT IN (
    SELECT payment_id FROM payments SEMI JOIN open_loans USING (loan_id)
    WHERE payment_date >= '2025-03-18' OR updated_at >= '2025-03-18')
