SELECT * EXCLUDE (header_ok, line_text, reason, outcome)
FROM {parsed_lines}
WHERE outcome = 'loaded'
