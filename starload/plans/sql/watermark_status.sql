WITH mark AS (SELECT coalesce(max(last_load), 'DT00000') AS mark FROM water_mark), dated AS (
    SELECT date_id, coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false) AS valid
    FROM source_cars
)
SELECT (FROM mark) AS last_load, min(date_id) AS min_date_id, max(date_id) AS max_date_id,
    max(date_id) FILTER (valid) AS max_valid_date_id,
    count(*) AS source_rows,
    count(*) FILTER (date_id > 'DT00000') AS rows_after_start,
    count(*) FILTER (valid AND date_id > (FROM mark)) AS pending_rows,
    count(*) FILTER (NOT valid) AS invalid_rows
FROM dated
