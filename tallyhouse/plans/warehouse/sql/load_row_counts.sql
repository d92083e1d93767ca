WITH states AS (
    SELECT run_at, (organization_id, synthetic_account_number, balance, created_at, updated_at) AS state,
           lag(state) OVER (PARTITION BY analytic_account_number ORDER BY run_at) AS earlier
    FROM accounts_at_run
)
SELECT r.run_at,
       count(s.run_at) FILTER (earlier IS NULL) AS rows_inserted,
       count(*) FILTER (earlier IS NOT NULL AND state IS DISTINCT FROM earlier) AS rows_updated,
       (SELECT count(*) FROM analytic_accounts
        WHERE analytic_account_number IS NULL AND arrived_at >= r.watermark AND arrived_at < r.run_at) AS rows_skipped
FROM runs r LEFT JOIN states s ON s.run_at = r.run_at
GROUP BY r.run_at, r.watermark
