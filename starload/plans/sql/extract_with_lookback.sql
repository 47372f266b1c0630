WITH mark AS (SELECT coalesce(max(last_load), 'DT00000') AS mark FROM water_mark), dates AS (
    SELECT DISTINCT date_id FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
), reload AS (
    SELECT date_id FROM dates WHERE date_id > (FROM mark)
    UNION ALL
    (SELECT date_id FROM dates WHERE date_id <= (FROM mark) ORDER BY date_id DESC LIMIT 30)
)
SELECT * EXCLUDE (source_system, inserted_at), true AS reloaded
FROM source_cars SEMI JOIN reload USING (date_id)
UNION ALL
SELECT * EXCLUDE (batch_id), false
FROM bronze_cars ANTI JOIN reload USING (date_id)
