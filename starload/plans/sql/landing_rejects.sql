-- include plans/sql/parsed_lines.sql
SELECT file_id, line_no, line_text, reason,
    CASE WHEN reason = 'number' THEN unconverted END AS bad_column
FROM parsed
WHERE reason IS NOT NULL
