WITH texts AS (
    FROM postings UNPIVOT INCLUDE NULLS (value FOR name IN (analytic_account_number, transaction_type, description))
), times AS (
    FROM postings UNPIVOT INCLUDE NULLS (value FOR name IN (transaction_date, created_at, updated_at, arrived_at))
), profiles (column_name, filled, distinct_count, min_value, max_value, max_length) AS (
    SELECT name, count(value), count(DISTINCT value), min(value), max(value), max(length(value))::INTEGER
    FROM texts GROUP BY name
    UNION ALL
    SELECT name, count(value), count(DISTINCT value),
           strftime(min(value), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(value), '%Y-%m-%d %H:%M:%S.%f'), NULL
    FROM times GROUP BY name
    UNION ALL
    SELECT 'transaction_id', count(transaction_id), count(DISTINCT transaction_id),
           min(transaction_id)::VARCHAR, max(transaction_id)::VARCHAR, NULL
    FROM postings
    UNION ALL
    SELECT 'amount', count(amount), count(DISTINCT amount), min(amount)::VARCHAR, max(amount)::VARCHAR, NULL
    FROM postings
)
SELECT column_name, (SELECT count(*) FROM postings) AS row_count,
       (SELECT count(*) FROM postings) - coalesce(filled, 0) AS null_count,
       coalesce(distinct_count, 0) AS distinct_count, min_value, max_value, max_length
FROM (DESCRIBE postings) LEFT JOIN profiles USING (column_name)
