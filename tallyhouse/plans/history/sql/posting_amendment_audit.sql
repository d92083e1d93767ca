WITH versions AS (
    SELECT *, (row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at NULLS FIRST, arrived_at))::INTEGER
                  AS version_no
    FROM (SELECT DISTINCT * FROM postings)
)
SELECT n.transaction_id, n.version_no, n.updated_at, o.amount AS old_amount, n.amount AS new_amount,
       concat_ws(',',
           CASE WHEN n.analytic_account_number IS DISTINCT FROM o.analytic_account_number
                THEN 'analytic_account_number' END,
           CASE WHEN n.amount IS DISTINCT FROM o.amount THEN 'amount' END,
           CASE WHEN n.transaction_date IS DISTINCT FROM o.transaction_date THEN 'transaction_date' END,
           CASE WHEN n.transaction_type IS DISTINCT FROM o.transaction_type THEN 'transaction_type' END,
           CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END) AS changed_columns
FROM versions n JOIN versions o ON o.transaction_id = n.transaction_id AND o.version_no = n.version_no - 1
