WITH runs(run_no, seen_before) AS (
    VALUES (1, TIMESTAMP '2023-01-01'), (2, '2024-01-01'), (3, '2024-07-01'), (4, 'infinity')
), seen AS (
    SELECT source_system, run_no,
        CASE WHEN inserted_at < seen_before AND regexp_full_match(date_id, 'DT[0-9]{5}')
            THEN date_id END AS date_id
    FROM source_cars, runs
), marks AS (
    SELECT source_system, run_no, coalesce(max(date_id), 'DT00000') AS new_mark,
        lag(new_mark, 1, 'DT00000') OVER (PARTITION BY source_system ORDER BY run_no) AS old_mark
    FROM seen
    GROUP BY source_system, run_no
)
SELECT m.source_system, m.run_no, old_mark, new_mark,
    count(*) FILTER (date_id > old_mark) AS copied_rows
FROM marks m
JOIN seen s ON s.run_no = m.run_no AND s.source_system IS NOT DISTINCT FROM m.source_system
GROUP BY ALL
