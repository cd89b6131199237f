SELECT file_name, line_text, reason
FROM {parsed_lines}
WHERE outcome = 'rejected'
