WITH daily AS (
    SELECT analytic_account_number, transaction_date::DATE AS day, sum(signed_amount) AS net FROM booked GROUP BY ALL
), days AS (
    SELECT analytic_account_number,
           unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS balance_date
    FROM latest_accounts
)
SELECT d.analytic_account_number, balance_date,
       coalesce(sum(net) FILTER (day = balance_date), 0)::DECIMAL(25, 2) AS net_change,
       coalesce(sum(net), 0)::DECIMAL(25, 2) AS closing_balance
FROM days d LEFT JOIN daily ON daily.analytic_account_number = d.analytic_account_number AND day <= balance_date
GROUP BY d.analytic_account_number, balance_date
