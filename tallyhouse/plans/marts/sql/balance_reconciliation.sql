SELECT a.analytic_account_number, balance AS stored_balance,
       coalesce(sum(signed_amount), 0)::DECIMAL(25, 2) AS posted_balance,
       (balance - posted_balance)::DECIMAL(25, 2) AS difference,
       CASE WHEN balance IS NULL THEN 'no_balance' WHEN difference = 0 THEN 'match' ELSE 'differs' END AS status
FROM latest_accounts a
LEFT JOIN booked b
       ON b.analytic_account_number = a.analytic_account_number
      AND b.transaction_date <= coalesce(a.updated_at, 'infinity')
GROUP BY a.analytic_account_number, balance
