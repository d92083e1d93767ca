SELECT 'row' AS layout, * FROM payments UNION ALL SELECT 'columnar', * FROM payments
