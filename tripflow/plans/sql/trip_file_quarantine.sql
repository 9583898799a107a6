SELECT file_name, line_no, line, field_count, expected_count FROM trip_file_lines WHERE kind = 'rejected'
