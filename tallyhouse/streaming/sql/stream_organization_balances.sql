SELECT organization_id, count(*) AS account_count, sum(balance)::DECIMAL(25, 2) AS total_balance
FROM latest_accounts SEMI JOIN organizations USING (organization_id)
GROUP BY organization_id
