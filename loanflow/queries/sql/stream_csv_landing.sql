SELECT
    file_name,
    header_ok,
    count(*) AS total_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    coalesce(sum(gca) FILTER (outcome = 'loaded'), 0) AS gca_total
FROM {parsed_lines}
GROUP BY ALL
