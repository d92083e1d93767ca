SELECT transaction_type_key, transaction_type, 'Auto-added from staging' AS description, loaded_at FROM type_keys
