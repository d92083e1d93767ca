SELECT DISTINCT p.*
FROM postings p JOIN runs ON arrived_at < run_at AND (created_at >= watermark OR updated_at >= watermark)
