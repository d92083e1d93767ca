WITH months AS (
    SELECT last_day(unnest(generate_series(DATE '2022-01-01', DATE '2025-03-01', INTERVAL 1 MONTH))) AS month_end
), accounts AS (
    SELECT * FROM account_states JOIN months ON valid_from::DATE <= month_end
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY month_end, analytic_account_number)
), ledger AS (
    SELECT * FROM synthetic_accounts JOIN months ON coalesce(updated_at, created_at)::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, synthetic_account_number
        ORDER BY coalesce(updated_at, created_at) DESC, arrived_at DESC, description DESC, account_type DESC) = 1
)
SELECT month_end, synthetic_account_number, account_type, count(*) AS account_count,
       sum(balance)::DECIMAL(25, 2) AS total_balance
FROM accounts LEFT JOIN ledger USING (month_end, synthetic_account_number)
GROUP BY ALL
