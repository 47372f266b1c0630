WITH mark AS (SELECT coalesce(max(last_load), 'DT00000') AS mark FROM water_mark), lost AS (
    SELECT * EXCLUDE (source_system, inserted_at) FROM source_cars
    EXCEPT ALL
    SELECT * EXCLUDE (batch_id) FROM bronze_cars
)
SELECT *, count(*) AS missing_copies
FROM lost
WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id <= (FROM mark)
GROUP BY ALL
