WITH mark AS (SELECT coalesce(max(last_load), 'DT00000') AS mark FROM water_mark), recent AS (
    SELECT printf('DT%05d', range) AS date_id FROM range(1, 100000)
    WHERE date_id <= (FROM mark)
    ORDER BY date_id DESC LIMIT 30
), late AS (
    SELECT * EXCLUDE (source_system, inserted_at) FROM source_cars SEMI JOIN recent USING (date_id)
    EXCEPT ALL
    SELECT * EXCLUDE (batch_id) FROM bronze_cars
), silver AS (
    SELECT * FROM late
    UNION ALL BY NAME
    SELECT * FROM bronze_cars
    UNION ALL BY NAME
    SELECT * FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id > (FROM mark)
),
-- include plans/sql/fact_after_load.sql
