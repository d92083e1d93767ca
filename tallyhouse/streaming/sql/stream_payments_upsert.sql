WITH candidates AS (
    SELECT *, true AS is_streamed FROM payments SEMI JOIN open_loans USING (loan_id)
    UNION ALL SELECT *, false FROM payments_replica
)
SELECT * EXCLUDE (is_streamed) FROM candidates
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, is_streamed DESC) = 1
