WITH batch AS (
    SELECT * FROM payments SEMI JOIN open_loans USING (loan_id)
    WHERE payment_date >= '2025-03-18' OR updated_at >= '2025-03-18'
)
SELECT *,
       CASE WHEN payment_id IN (SELECT payment_id FROM payments_replica) THEN 'replaced' ELSE 'inserted' END AS action
FROM batch
UNION ALL
SELECT *, 'kept' FROM payments_replica ANTI JOIN batch USING (payment_id)
