WITH members AS (
    SELECT * FROM organizations JOIN runs ON arrived_at < run_at WHERE organization_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization_id
        ORDER BY run_at, updated_at DESC, arrived_at DESC, organization_name DESC, registration_number DESC,
                 address DESC, contact_info DESC, created_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY run_at, organization_id) AS organization_key, organization_id,
       organization_name, registration_number, address, contact_info, created_at, updated_at, run_at AS loaded_at
FROM members
