SELECT file_id, file_name, line, reason FROM feed_lines WHERE reason IS NOT NULL
