WITH monthly AS (
    SELECT synthetic_account_number AS ledger, date_trunc('month', transaction_date) AS month,
           sum(amount) FILTER (NOT is_outflow) AS came_in, sum(amount) FILTER (is_outflow) AS went_out,
           sum(signed_amount) AS net
    FROM booked JOIN latest_accounts USING (analytic_account_number) GROUP BY ALL
), periods AS (
    SELECT ledger, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS period_start
    FROM monthly GROUP BY ledger
)
SELECT p.ledger AS synthetic_account_number, period_start,
       coalesce(sum(net) FILTER (month < period_start), 0)::DECIMAL(25, 2) AS opening_balance,
       coalesce(sum(came_in) FILTER (month = period_start), 0)::DECIMAL(25, 2) AS inflow,
       coalesce(sum(went_out) FILTER (month = period_start), 0)::DECIMAL(25, 2) AS outflow,
       sum(net)::DECIMAL(25, 2) AS closing_balance
FROM periods p JOIN monthly m ON m.ledger IS NOT DISTINCT FROM p.ledger AND month <= period_start
GROUP BY p.ledger, period_start
