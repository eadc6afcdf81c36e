SELECT file_name, line_no, line, reason FROM parsed_lines WHERE reason IS NOT NULL
