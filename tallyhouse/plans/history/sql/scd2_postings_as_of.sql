WITH periods AS (
    SELECT *,
           lead(valid_from, 1, 'infinity') OVER (PARTITION BY analytic_account_number ORDER BY valid_from) AS valid_to
    FROM account_states
)
SELECT transaction_id, p.analytic_account_number, transaction_date, amount,
       organization_id, synthetic_account_number, balance, valid_from IS NOT NULL AS state_found
FROM latest_postings p
LEFT JOIN periods s
       ON s.analytic_account_number = p.analytic_account_number
      AND valid_from <= transaction_date AND transaction_date < valid_to
