SELECT file_name, id, value FROM landed_lines WHERE reason IS NULL
