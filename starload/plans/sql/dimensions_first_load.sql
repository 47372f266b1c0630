WITH members(dimension, member_id, attribute) AS (
    SELECT 'model', model_id,
        any_value(split_part(model_id, '-', 1))
    FROM bronze_cars GROUP BY model_id
    UNION ALL
    SELECT 'branch', branch_id,
        first(branch_name ORDER BY date_id DESC NULLS LAST, branch_name DESC)
            FILTER (branch_name IS NOT NULL)
    FROM bronze_cars GROUP BY branch_id
    UNION ALL
    SELECT 'dealer', dealer_id,
        first(dealer_name ORDER BY date_id DESC NULLS LAST, dealer_name DESC)
            FILTER (dealer_name IS NOT NULL)
    FROM bronze_cars GROUP BY dealer_id
    UNION ALL
    SELECT 'date', date_id,
        NULL::VARCHAR
    FROM bronze_cars GROUP BY date_id
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member_id) AS surrogate_key
FROM members
WHERE member_id IS NOT NULL
