SELECT (3 - grouping(account_type) - grouping(synthetic_account_number) - grouping(analytic_account_number))::INTEGER
           AS depth,
       account_type, synthetic_account_number, analytic_account_number,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS posting_count
FROM booked
JOIN latest_accounts USING (analytic_account_number)
LEFT JOIN latest_ledger_accounts USING (synthetic_account_number)
GROUP BY ROLLUP (account_type, synthetic_account_number, analytic_account_number)
HAVING count(*) > 0
