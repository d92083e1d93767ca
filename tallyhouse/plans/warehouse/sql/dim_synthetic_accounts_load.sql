WITH members AS (
    SELECT * FROM synthetic_accounts JOIN runs ON arrived_at < run_at WHERE synthetic_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY synthetic_account_number
        ORDER BY run_at, updated_at DESC, arrived_at DESC, description DESC, account_type DESC, created_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY run_at, synthetic_account_number) AS synthetic_account_key,
       synthetic_account_number, description, account_type, created_at, updated_at, run_at AS loaded_at
FROM members
