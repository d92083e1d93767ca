SELECT organization_id, account_type, year(transaction_date)::INTEGER AS posting_year, organization_name,
       sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS posting_count,
       count(DISTINCT analytic_account_number) AS account_count
FROM booked
JOIN latest_accounts USING (analytic_account_number)
LEFT JOIN latest_organizations USING (organization_id)
LEFT JOIN latest_ledger_accounts USING (synthetic_account_number)
GROUP BY ALL
