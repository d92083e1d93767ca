WITH owned AS (
    SELECT organization_id, analytic_account_number, sum(abs(amount))::DECIMAL(25, 2) AS turnover
    FROM booked JOIN latest_accounts USING (analytic_account_number) WHERE organization_id IS NOT NULL GROUP BY ALL
)
SELECT organization_id,
       (row_number() OVER (PARTITION BY organization_id ORDER BY turnover DESC, analytic_account_number))::INTEGER
           AS place,
       analytic_account_number, turnover,
       turnover::DOUBLE / nullif(sum(turnover) OVER (PARTITION BY organization_id), 0)::DOUBLE AS share
FROM owned
QUALIFY place <= 3
