WITH
-- The replayed runs, each with the start of the one before it.
runs (run_at, watermark) AS (
    VALUES (TIMESTAMP '2024-07-01', TIMESTAMP '1970-01-01'),
           (TIMESTAMP '2025-01-01', TIMESTAMP '2024-07-01'),
           (TIMESTAMP '2025-04-01', TIMESTAMP '2025-01-01')
),

-- The latest version of each key. DuckDB sorts nulls last in both directions.
latest_postings AS (
    SELECT * FROM postings
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, arrived_at DESC) = 1
),
latest_accounts AS (
    SELECT * FROM analytic_accounts WHERE analytic_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY analytic_account_number
        ORDER BY updated_at DESC, arrived_at DESC, organization_id DESC, synthetic_account_number DESC,
                 balance DESC, created_at DESC) = 1
),
latest_ledger_accounts AS (
    SELECT * FROM synthetic_accounts WHERE synthetic_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY synthetic_account_number
        ORDER BY updated_at DESC, arrived_at DESC, description DESC, account_type DESC, created_at DESC) = 1
),
latest_organizations AS (
    SELECT * FROM organizations WHERE organization_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization_id
        ORDER BY updated_at DESC, arrived_at DESC, organization_name DESC, registration_number DESC,
                 address DESC, contact_info DESC, created_at DESC) = 1
),
latest_loans AS (
    SELECT * FROM loans WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_id
        ORDER BY updated_at DESC, customer_id DESC, product_id DESC, amount DESC, start_date DESC,
                 end_date DESC, status DESC, created_at DESC) = 1
),
open_loans AS (
    SELECT DISTINCT loan_id FROM loans WHERE status = 'Открыт' AND loan_id IS NOT NULL
),

-- The postings that count, with their direction.
booked AS (
    SELECT *,
           lower(trim(transaction_type, ' ')) IN ('withdrawal', 'transfer', 'fee') AS is_outflow,
           CASE WHEN is_outflow THEN -amount ELSE amount END AS signed_amount
    FROM latest_postings
    WHERE transaction_date IS NOT NULL AND transaction_type IS NOT NULL
      AND analytic_account_number IN (SELECT analytic_account_number FROM analytic_accounts)
),

-- What each run sees.
postings_at_run AS (
    SELECT p.*, r.*,
           transaction_date IS NOT NULL AND transaction_type IS NOT NULL AND EXISTS (
               SELECT 1 FROM analytic_accounts a
               WHERE a.analytic_account_number = p.analytic_account_number AND a.arrived_at < r.run_at
           ) AS is_loadable
    FROM postings p JOIN runs r ON p.arrived_at < r.run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, transaction_id ORDER BY updated_at DESC, arrived_at DESC) = 1
),
accounts_at_run AS (
    SELECT * FROM analytic_accounts JOIN runs ON arrived_at < run_at WHERE analytic_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_at, analytic_account_number
        ORDER BY updated_at DESC, arrived_at DESC, organization_id DESC, synthetic_account_number DESC,
                 balance DESC, created_at DESC) = 1
),

-- Surrogate keys go to each run's new members in the order of their natural keys.
account_keys AS (
    SELECT row_number() OVER (ORDER BY min(run_at), analytic_account_number) AS analytic_account_key,
           analytic_account_number, min(run_at) AS loaded_at
    FROM accounts_at_run GROUP BY analytic_account_number
),
type_keys AS (
    SELECT row_number() OVER (ORDER BY min(run_at), transaction_type) AS transaction_type_key,
           transaction_type, min(run_at) AS loaded_at
    FROM postings JOIN runs ON arrived_at < run_at WHERE transaction_type IS NOT NULL GROUP BY transaction_type
),

-- What the full refreshes stage, and what each then finds, loads and re-sums.
staged_postings AS (
    SELECT s.*, min(run_at) AS staged_at FROM postings s
    JOIN runs ON arrived_at < run_at AND (created_at >= watermark OR updated_at >= watermark) GROUP BY ALL
),
staged_accounts AS (
    SELECT s.*, min(run_at) AS staged_at FROM analytic_accounts s
    JOIN runs ON arrived_at < run_at AND (created_at >= watermark OR updated_at >= watermark) GROUP BY ALL
),
staged_ledger_accounts AS (
    SELECT s.*, min(run_at) AS staged_at FROM synthetic_accounts s
    JOIN runs ON arrived_at < run_at AND (created_at >= watermark OR updated_at >= watermark) GROUP BY ALL
),
staged_organizations AS (
    SELECT s.*, min(run_at) AS staged_at FROM organizations s
    JOIN runs ON arrived_at < run_at AND (created_at >= watermark OR updated_at >= watermark) GROUP BY ALL
),
refreshed_members AS (
    SELECT * FROM staged_accounts JOIN runs ON staged_at <= run_at WHERE analytic_account_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_at, analytic_account_number
        ORDER BY updated_at DESC, arrived_at DESC, organization_id DESC, synthetic_account_number DESC,
                 balance DESC, created_at DESC) = 1
),
refreshed_newest AS (
    SELECT * FROM staged_postings JOIN runs ON staged_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, transaction_id ORDER BY updated_at DESC, arrived_at DESC) = 1
),
refreshed_loadable AS (
    SELECT *, greatest(created_at, updated_at) AS changed_at
    FROM refreshed_newest SEMI JOIN refreshed_members USING (run_at, analytic_account_number)
    WHERE transaction_date IS NOT NULL AND transaction_type IS NOT NULL
),
refreshed_fact AS (
    SELECT * FROM refreshed_loadable QUALIFY run_at = min(run_at) OVER (PARTITION BY transaction_id)
),
refreshed_history_1 AS (
    SELECT * FROM refreshed_loadable WHERE run_at = '2024-07-01' AND changed_at >= '1970-01-01'
),
refreshed_history_2 AS (
    FROM refreshed_history_1 UNION ALL FROM refreshed_loadable
    WHERE run_at = '2025-01-01' AND changed_at >= (SELECT coalesce(max(run_at), '1970-01-01') FROM refreshed_history_1)
),
refreshed_history_3 AS (
    FROM refreshed_history_2 UNION ALL FROM refreshed_loadable
    WHERE run_at = '2025-04-01' AND changed_at >= (SELECT coalesce(max(run_at), '1970-01-01') FROM refreshed_history_2)
),
refreshed_balances AS (
    SELECT organization_id, run_at, sum(balance) AS balance FROM refreshed_members m
    WHERE organization_id IN (SELECT organization_id FROM staged_organizations o WHERE o.staged_at <= m.run_at)
    GROUP BY organization_id, run_at HAVING bool_or(updated_at >= watermark)
),

-- The version of an account that wins at each time of effect.
account_states AS (
    SELECT *, coalesce(updated_at, created_at) AS valid_from
    FROM analytic_accounts WHERE analytic_account_number IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY analytic_account_number, valid_from
        ORDER BY arrived_at DESC, organization_id DESC, synthetic_account_number DESC, balance DESC) = 1
),

-- The lines of the delivered files after their headers.
landed_fields AS (
    SELECT file_name, line_text,
           regexp_full_match(line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))+') AS has_shape,
           regexp_extract(line_text, '^(?:"((?:[^"]|"")*)"|([^,"]*)),(?:"((?:[^"]|"")*)"|([^,"]*))(?:,|$)',
                          ['quoted_id', 'id', 'quoted_value', 'value']) AS f
    FROM landing_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
landed_lines AS (
    SELECT file_name,
           CASE WHEN has_shape AND regexp_full_match(concat(f.quoted_id, f.id), ' *[+-]?[0-9]+ *')
                THEN try_cast(concat(f.quoted_id, f.id) AS INTEGER) END AS id,
           CASE WHEN id IS NOT NULL THEN concat(replace(f.quoted_value, '""', '"'), f.value) END AS value,
           CASE WHEN NOT has_shape THEN 'bad_shape' WHEN id IS NULL THEN 'bad_id' END AS reason,
           CASE WHEN id IS NULL THEN line_text END AS raw_line
    FROM landed_fields
)
