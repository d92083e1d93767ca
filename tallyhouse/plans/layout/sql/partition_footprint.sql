-- Files and bytes depend on the layout, so those columns are left out.
SELECT date_trunc('month', transaction_date)::DATE AS partition_month, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM postings) AS row_share
FROM postings GROUP BY partition_month
