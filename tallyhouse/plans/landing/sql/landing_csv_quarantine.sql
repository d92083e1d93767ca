SELECT file_name, id, value, reason, raw_line FROM landed_lines
