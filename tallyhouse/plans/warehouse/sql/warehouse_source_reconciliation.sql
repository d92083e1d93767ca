SELECT transaction_id,
       CASE WHEN f.amount IS NULL THEN 'missing' ELSE 'outdated' END AS kind,
       CASE WHEN NOT EXISTS (
                FROM staged_postings v WHERE v.transaction_id = s.transaction_id AND v.arrived_at = s.arrived_at
            ) THEN 'not_staged'
            WHEN f.amount IS NULL THEN 'skipped'
            ELSE 'corrected_after_load' END AS cause,
       s.amount AS source_amount, f.amount AS fact_amount,
       (s.amount - coalesce(f.amount, 0))::DECIMAL(25, 2) AS difference
FROM latest_postings s LEFT JOIN refreshed_fact f USING (transaction_id)
WHERE s.amount IS DISTINCT FROM f.amount
   OR s.analytic_account_number IS DISTINCT FROM f.analytic_account_number
   OR s.transaction_date::DATE IS DISTINCT FROM f.transaction_date::DATE
   OR s.transaction_type IS DISTINCT FROM f.transaction_type
