SELECT * FROM payments WHERE payment_id NOT IN (SELECT payment_id FROM payments_replica)
