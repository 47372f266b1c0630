WITH mark AS (SELECT coalesce(max(last_load), 'DT00000') AS mark FROM water_mark), silver AS (
    SELECT * FROM bronze_cars
    UNION ALL BY NAME
    SELECT * FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id > (FROM mark)
),
-- include plans/sql/fact_after_load.sql
