WITH mark AS (
    SELECT coalesce(max(last_load_date), '1970-01-01') AS since FROM load_marks WHERE table_name = 'postings'
)
SELECT p.*, coalesce(created_at >= since, false) AS created_since, coalesce(updated_at >= since, false) AS updated_since
FROM postings p JOIN mark ON created_at >= since OR updated_at >= since
