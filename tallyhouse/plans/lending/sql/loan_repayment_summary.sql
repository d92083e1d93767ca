WITH counted AS (
    SELECT *, payment_date - lag(payment_date) OVER (PARTITION BY loan_id ORDER BY payment_date) AS gap
    FROM payments WHERE amount IS NOT NULL AND payment_date <= '2025-04-01'
)
SELECT loan_id, status, l.amount AS principal, count(payment_id) AS payment_count,
       coalesce(sum(p.amount), 0) AS paid_total, max(payment_date) AS last_payment_date,
       (DATE '2025-04-01' - coalesce(max(payment_date), start_date))::INTEGER AS idle_days,
       max(gap)::INTEGER AS longest_gap_days
FROM latest_loans l LEFT JOIN counted p USING (loan_id)
GROUP BY loan_id, status, l.amount, start_date
