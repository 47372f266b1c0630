WITH ids(dimension, member_id) AS (
    SELECT 'model', model_id FROM source_cars
    UNION ALL SELECT 'branch', branch_id FROM source_cars
    UNION ALL SELECT 'dealer', dealer_id FROM source_cars
    UNION ALL SELECT 'date', date_id FROM source_cars
), counted AS (
    SELECT *, count(*) AS row_count,
        translate(
            trim(member_id, ' ' || chr(9) || chr(13) || chr(10) || chr(160)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS tidied
    FROM ids
    GROUP BY ALL
)
SELECT dimension, member_id, row_count,
    first(member_id) OVER by_use AS usual_id, first(row_count) OVER by_use AS usual_rows
FROM counted
WHERE tidied <> ''
WINDOW by_use AS (PARTITION BY dimension, tidied ORDER BY row_count DESC, member_id)
QUALIFY member_id <> usual_id
