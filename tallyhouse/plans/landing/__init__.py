"""Generation, delivery and ingestion of daily ``id,value`` CSV files."""
