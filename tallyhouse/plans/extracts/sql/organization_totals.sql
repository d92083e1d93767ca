SELECT organization_id, sum(balance)::DECIMAL(25, 2) AS total_balance
FROM latest_accounts JOIN latest_organizations USING (organization_id)
GROUP BY organization_id
