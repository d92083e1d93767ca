-- Sizes and times are measured, so those columns are left out.
WITH totals AS (
    SELECT count(*) AS joined_rows, count(DISTINCT loan_id) AS loans_matched, sum(p.amount) AS payment_total
    FROM payments p JOIN (FROM loans ORDER BY ALL LIMIT 1000) USING (loan_id)
)
SELECT *
FROM (VALUES ('row'), ('columnar')) AS orientations (orientation),
     (VALUES ('by_payment_id'), ('by_loan_id'), ('by_loan_id_sorted')) AS arrangements (arrangement),
     totals
