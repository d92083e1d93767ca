SELECT * FROM latest_postings
