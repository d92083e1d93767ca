WITH arrivals (table_name, day) AS (
    SELECT 'postings', arrived_at::DATE FROM postings
    UNION ALL SELECT 'analytic_accounts', arrived_at::DATE FROM analytic_accounts
    UNION ALL SELECT 'synthetic_accounts', arrived_at::DATE FROM synthetic_accounts
    UNION ALL SELECT 'organizations', arrived_at::DATE FROM organizations
)
SELECT table_name, day, format('Table {} on {}. Rows arrived: {}', table_name, day, count(*)) AS message
FROM arrivals GROUP BY table_name, day
