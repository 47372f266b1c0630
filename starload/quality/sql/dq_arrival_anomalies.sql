WITH daily AS (
    SELECT source_system, inserted_at::DATE AS arrival_date, count(*) AS sent,
        count(*) FILTER (branch_id IS NULL OR dealer_id IS NULL OR model_id IS NULL) AS lacking
    FROM source_cars
    GROUP BY ALL
), spans AS (
    SELECT source_system, min(arrival_date) AS first_day FROM daily GROUP BY ALL
), days AS (
    SELECT source_system,
        unnest(generate_series(first_day, (SELECT max(arrival_date) FROM daily), INTERVAL 1 DAY))::DATE
            AS arrival_date
    FROM spans
), filled AS (
    SELECT d.*, coalesce(sent, 0) AS row_count, coalesce(lacking, 0) AS null_id_rows
    FROM days d LEFT JOIN daily a
        ON d.source_system IS NOT DISTINCT FROM a.source_system AND d.arrival_date = a.arrival_date
), compared AS (
    SELECT f.*, median(e.row_count) AS usual_rows, median(e.null_id_rows) AS usual_null_id_rows
    FROM filled f JOIN filled e
        ON f.source_system IS NOT DISTINCT FROM e.source_system
        AND dayofweek(f.arrival_date) = dayofweek(e.arrival_date)
        AND e.arrival_date BETWEEN f.arrival_date - 56 AND f.arrival_date - 7
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT *,
    CASE
        WHEN row_count > 2 * usual_rows + 10 THEN 'surge'
        WHEN usual_rows > 2 * row_count + 10 THEN 'drop'
        WHEN null_id_rows > 2 * usual_null_id_rows + 10 THEN 'null_ids'
    END AS finding
FROM compared
WHERE finding IS NOT NULL
