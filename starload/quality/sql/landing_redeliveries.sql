WITH contents AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS texts FROM landing_lines GROUP BY file_id
)
SELECT file_id, coalesce(len(texts), 0) AS line_count,
    first(file_id) OVER (PARTITION BY header_line, texts ORDER BY fetched_at, file_id)
        AS first_file_id,
    first_file_id <> file_id AS is_repeat
FROM landing_files LEFT JOIN contents USING (file_id)
