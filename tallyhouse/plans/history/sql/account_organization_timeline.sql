WITH names AS (
    SELECT organization_id, organization_name, coalesce(updated_at, created_at) AS named_at
    FROM organizations WHERE organization_id IS NOT NULL AND named_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization_id, named_at ORDER BY arrived_at DESC, organization_name DESC) = 1
), owned AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY analytic_account_number ORDER BY valid_from) AS until
    FROM account_states
), moments AS (
    SELECT analytic_account_number, organization_id, valid_from FROM owned
    UNION
    SELECT analytic_account_number, organization_id, named_at
    FROM owned JOIN names USING (organization_id) WHERE valid_from < named_at AND named_at < until
), states AS (
    SELECT m.*, organization_name, (m.organization_id, organization_name) AS state
    FROM moments m ASOF LEFT JOIN names n ON n.organization_id = m.organization_id AND valid_from >= named_at
), openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY analytic_account_number ORDER BY valid_from)
)
SELECT analytic_account_number, valid_from,
       lead(valid_from) OVER (PARTITION BY analytic_account_number ORDER BY valid_from) AS valid_to,
       organization_id, organization_name
FROM openings
