WITH members(dimension, member_id) AS (
    SELECT 'model', model_id FROM source_cars
    UNION SELECT 'branch', branch_id FROM source_cars
    UNION SELECT 'dealer', dealer_id FROM source_cars
    UNION SELECT 'date', date_id FROM source_cars
), stored(dimension, member_id, stored_key, stored_attribute) AS (
    SELECT 'model', model_id, dim_model_key, model_category FROM gold_model
    UNION ALL SELECT 'branch', branch_id, dim_branch_key, branch_name FROM gold_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name FROM gold_dealer
    UNION ALL SELECT 'date', date_id, dim_date_key, NULL FROM gold_date
)
SELECT dimension, member_id,
    (SELECT coalesce(max(stored_key), 0) FROM stored s WHERE s.dimension = m.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY member_id) AS surrogate_key
FROM members m ANTI JOIN stored USING (dimension, member_id)
WHERE member_id IS NOT NULL
