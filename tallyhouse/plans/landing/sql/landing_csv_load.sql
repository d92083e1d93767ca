SELECT file_name, id, value FROM landed_lines QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
