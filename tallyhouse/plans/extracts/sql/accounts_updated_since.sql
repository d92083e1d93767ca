SELECT * FROM analytic_accounts
WHERE updated_at >= (
    SELECT coalesce(max(last_load_date), '1970-01-01') FROM load_marks WHERE table_name = 'analytic_accounts')
