WITH owners AS (
    SELECT row_number() OVER (ORDER BY min(run_at), organization_id) AS organization_key,
           organization_id, min(run_at) AS known_at
    FROM organizations JOIN runs ON arrived_at < run_at WHERE organization_id IS NOT NULL GROUP BY organization_id
)
SELECT organization_key, organization_id, sum(balance)::DECIMAL(25, 2) AS total_balance, run_at AS last_updated
FROM accounts_at_run JOIN owners USING (organization_id)
WHERE known_at <= run_at
GROUP BY organization_key, organization_id, run_at HAVING bool_or(updated_at >= watermark)
QUALIFY run_at = max(run_at) OVER (PARTITION BY organization_id)
