SELECT analytic_account_number, date_trunc('quarter', transaction_date)::DATE AS period_start,
       coalesce(sum(amount) FILTER (NOT is_outflow), 0)::DECIMAL(25, 2) AS inflow,
       coalesce(sum(amount) FILTER (is_outflow), 0)::DECIMAL(25, 2) AS outflow,
       sum(signed_amount)::DECIMAL(25, 2) AS net, count(*) AS posting_count
FROM booked GROUP BY ALL
