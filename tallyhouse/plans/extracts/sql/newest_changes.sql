WITH newest (table_name, changed_at) AS (
    SELECT 'postings', greatest(max(created_at), max(updated_at)) FROM postings
    UNION ALL SELECT 'analytic_accounts', greatest(max(created_at), max(updated_at)) FROM analytic_accounts
    UNION ALL SELECT 'synthetic_accounts', greatest(max(created_at), max(updated_at)) FROM synthetic_accounts
    UNION ALL SELECT 'organizations', greatest(max(created_at), max(updated_at)) FROM organizations
)
SELECT table_name, coalesce(changed_at, TIMESTAMP '1970-01-01') AS high_water_mark FROM newest
