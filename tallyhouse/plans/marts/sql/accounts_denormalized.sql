SELECT analytic_account_number, organization_id, synthetic_account_number, balance, organization_name,
       registration_number, address, contact_info, description AS ledger_description, account_type
FROM latest_accounts
LEFT JOIN latest_organizations USING (organization_id)
LEFT JOIN latest_ledger_accounts USING (synthetic_account_number)
