WITH loaded (table_name, newest) AS (
    SELECT 'postings', greatest(max(created_at), max(updated_at)) FROM postings
    UNION ALL SELECT 'analytic_accounts', greatest(max(created_at), max(updated_at)) FROM analytic_accounts
    UNION ALL SELECT 'synthetic_accounts', greatest(max(created_at), max(updated_at)) FROM synthetic_accounts
    UNION ALL SELECT 'organizations', greatest(max(created_at), max(updated_at)) FROM organizations
)
SELECT coalesce(l.table_name, m.table_name) AS table_name,
       CASE WHEN l.table_name IS NULL THEN m.last_load_date ELSE TIMESTAMP '2025-04-01' END AS last_load_date,
       CASE WHEN l.table_name IS NULL THEN 'kept'
            WHEN m.table_name IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       coalesce(m.last_load_date, TIMESTAMP '1970-01-01') AS previous_mark,
       CASE WHEN l.table_name IS NOT NULL THEN coalesce(newest, TIMESTAMP '1970-01-01') END AS high_water_mark
FROM loaded l FULL JOIN load_marks m ON l.table_name = m.table_name
