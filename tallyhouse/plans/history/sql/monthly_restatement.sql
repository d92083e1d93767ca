WITH months AS (
    SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS transaction_month
    FROM postings WHERE transaction_date IS NOT NULL
), at_close AS (
    SELECT * FROM postings JOIN months ON arrived_at < transaction_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY transaction_month, transaction_id ORDER BY updated_at DESC, arrived_at DESC) = 1
), reported AS (
    SELECT transaction_month, count(*) AS postings, sum(amount) AS amount
    FROM at_close WHERE date_trunc('month', transaction_date) = transaction_month GROUP BY ALL
), present AS (
    SELECT date_trunc('month', transaction_date)::DATE AS transaction_month, count(*) AS postings, sum(amount) AS amount
    FROM latest_postings GROUP BY ALL
)
SELECT transaction_month,
       coalesce(r.postings, 0) AS reported_count, coalesce(r.amount, 0)::DECIMAL(25, 2) AS reported_amount,
       coalesce(p.postings, 0) AS current_count, coalesce(p.amount, 0)::DECIMAL(25, 2) AS current_amount,
       (current_amount - reported_amount)::DECIMAL(25, 2) AS difference
FROM months LEFT JOIN reported r USING (transaction_month) LEFT JOIN present p USING (transaction_month)
