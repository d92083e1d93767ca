WITH names (table_name) AS (
    VALUES ('postings'), ('analytic_accounts'), ('synthetic_accounts'), ('organizations')
), versions (table_name, created_at, updated_at, arrived_at) AS (
    SELECT 'postings', created_at, updated_at, arrived_at FROM (SELECT DISTINCT * FROM postings)
    UNION ALL
    SELECT 'analytic_accounts', created_at, updated_at, arrived_at FROM (SELECT DISTINCT * FROM analytic_accounts)
    UNION ALL
    SELECT 'synthetic_accounts', created_at, updated_at, arrived_at FROM (SELECT DISTINCT * FROM synthetic_accounts)
    UNION ALL
    SELECT 'organizations', created_at, updated_at, arrived_at FROM (SELECT DISTINCT * FROM organizations)
), staged AS (
    SELECT table_name,
           (SELECT min(run_at) FROM runs
            WHERE arrived_at < run_at AND (created_at >= watermark OR updated_at >= watermark)) AS staged_at
    FROM versions
)
SELECT run_at, table_name, watermark AS watermark_used,
       count(*) FILTER (staged_at = run_at) AS rows_inserted,
       count(*) FILTER (staged_at <= run_at) AS rows_staged,
       'Incremental load for table ' || table_name || ' completed. Rows inserted: ' || rows_inserted AS message
FROM runs, names LEFT JOIN staged USING (table_name)
GROUP BY run_at, table_name, watermark
