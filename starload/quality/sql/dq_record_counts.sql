WITH mark AS (SELECT coalesce(max(last_load), 'DT00000') AS mark FROM water_mark), layers AS (
    SELECT date_id, 'source' AS layer FROM source_cars
    UNION ALL SELECT date_id, 'bronze' FROM bronze_cars
    UNION ALL SELECT date_id, 'fact' FROM gold_fact LEFT JOIN gold_date USING (dim_date_key)
)
SELECT date_id,
    count(*) FILTER (layer = 'source') AS source_rows,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    CASE
        WHEN source_rows = bronze_rows THEN 'ok'
        WHEN source_rows < bronze_rows THEN 'surplus'
        WHEN regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id > (FROM mark) THEN 'pending'
        ELSE 'short'
    END AS status
FROM layers
GROUP BY date_id
