WITH both_sides AS (
    SELECT *, true AS is_source FROM payments UNION ALL SELECT *, false FROM payments_replica
), fingerprints AS (
    SELECT is_source, date_trunc('month', payment_date)::DATE AS payment_month,
           ('0x' || md5(concat(payment_id, '|', loan_id, '|', payment_date, '|', amount, '|',
                               strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '|',
                               strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')))[:8])::BIGINT AS fingerprint
    FROM both_sides
)
SELECT payment_month, count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS replica_rows,
       coalesce(sum(fingerprint) FILTER (is_source), 0)::BIGINT AS source_checksum,
       coalesce(sum(fingerprint) FILTER (NOT is_source), 0)::BIGINT AS replica_checksum,
       source_rows = replica_rows AND source_checksum = replica_checksum AS in_sync
FROM fingerprints GROUP BY payment_month
