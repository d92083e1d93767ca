SELECT 'range' AS lookup, * FROM payments WHERE created_at >= '2024-12-01' AND created_at < '2025-01-01'
UNION ALL
SELECT 'point', * FROM payments
WHERE loan_id = (SELECT min(loan_id) FROM payments) OR loan_id = (SELECT max(loan_id) FROM payments)
