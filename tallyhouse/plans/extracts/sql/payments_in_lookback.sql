SELECT * FROM payments WHERE payment_date >= '2025-03-18' OR updated_at >= '2025-03-18'
