SELECT s.payment_id, CASE WHEN r.payment_id IS NULL THEN 'missing' ELSE 'different' END AS kind,
       s.amount AS source_amount, r.amount AS replica_amount,
       CASE WHEN l.loan_id IS NULL THEN 'loan_not_open'
            WHEN s.payment_date >= '2025-03-18' OR s.updated_at >= '2025-03-18' THEN 'next_upsert'
            ELSE 'outside_window' END AS outlook
FROM (FROM payments EXCEPT FROM payments_replica) s
LEFT JOIN payments_replica r ON r.payment_id = s.payment_id
LEFT JOIN open_loans l ON l.loan_id = s.loan_id
UNION ALL
SELECT payment_id, 'extra', NULL, amount, 'deleted_at_source'
FROM payments_replica ANTI JOIN payments USING (payment_id)
