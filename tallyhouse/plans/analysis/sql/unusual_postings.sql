WITH groups AS (
    SELECT analytic_account_number, transaction_type, list(amount) AS amounts, (count(*) + 1) // 2 AS middle,
           list_sort(list(amount))[(count(*) + 1) // 2] AS usual_amount
    FROM latest_postings GROUP BY analytic_account_number, transaction_type HAVING count(*) >= 20
), spreads AS (
    SELECT analytic_account_number, transaction_type, usual_amount,
           list_sort([abs(a - usual_amount) FOR a IN amounts])[middle]::DECIMAL(25, 2) AS usual_deviation
    FROM groups
)
SELECT transaction_id, analytic_account_number, transaction_type, amount, usual_amount, usual_deviation
FROM latest_postings JOIN spreads USING (analytic_account_number, transaction_type)
WHERE usual_deviation > 0 AND abs(amount - usual_amount) > 10 * usual_deviation
