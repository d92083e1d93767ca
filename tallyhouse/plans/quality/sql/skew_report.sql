WITH candidates (table_name, column_name) AS (
    VALUES ('postings', 'transaction_id'), ('postings', 'analytic_account_number'), ('postings', 'transaction_type'),
           ('payments', 'payment_id'), ('payments', 'loan_id')
), keys (column_name, value) AS (
    SELECT 'transaction_id', transaction_id::VARCHAR FROM postings
    UNION ALL SELECT 'analytic_account_number', analytic_account_number FROM postings
    UNION ALL SELECT 'transaction_type', transaction_type FROM postings
    UNION ALL SELECT 'payment_id', payment_id::VARCHAR FROM payments
    UNION ALL SELECT 'loan_id', loan_id::VARCHAR FROM payments
), filled AS (
    SELECT column_name, coalesce(('0x' || md5(value)[:8])::BIGINT % 9, 0) AS segment, count(*) AS size
    FROM keys GROUP BY ALL
), sizes AS (
    SELECT table_name, column_name, coalesce(size, 0) AS size
    FROM (SELECT *, unnest(range(9)) AS segment FROM candidates) LEFT JOIN filled USING (column_name, segment)
)
SELECT table_name, column_name, min(size) AS min_rows, max(size) AS max_rows,
       100 * stddev_pop(size) / nullif(avg(size), 0) AS skew_coefficient,
       (max(size) - avg(size)) / nullif(max(size), 0) AS idle_fraction
FROM sizes GROUP BY table_name, column_name
