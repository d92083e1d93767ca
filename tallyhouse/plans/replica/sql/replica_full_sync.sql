SELECT *, CASE WHEN payment_id IN (SELECT payment_id FROM payments_replica) THEN 'update' ELSE 'insert' END AS action
FROM (FROM payments EXCEPT FROM payments_replica)
UNION ALL
SELECT *, 'delete' FROM payments_replica ANTI JOIN payments USING (payment_id)
