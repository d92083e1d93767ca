SELECT r.payment_id, r.loan_id, r.payment_date,
       CASE WHEN s.payment_id IS NULL THEN r.amount ELSE s.amount END AS amount, r.created_at,
       CASE WHEN s.payment_id IS NULL THEN r.updated_at ELSE s.updated_at END AS updated_at,
       s.payment_id IS NOT NULL
           AND (s.amount IS DISTINCT FROM r.amount OR s.updated_at IS DISTINCT FROM r.updated_at) AS changed
FROM payments_replica r
LEFT JOIN payments s ON s.payment_id = CASE WHEN r.payment_date >= '2024-01-01' THEN r.payment_id END
