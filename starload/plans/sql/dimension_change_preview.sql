WITH pairs(dimension, member_id, attribute) AS (
    SELECT 'model', model_id, split_part(model_id, '-', 1) FROM bronze_cars
    UNION SELECT 'branch', branch_id, branch_name FROM bronze_cars
    UNION SELECT 'dealer', dealer_id, dealer_name FROM bronze_cars
    UNION SELECT 'date', date_id, NULL FROM bronze_cars
), stored(dimension, member_id, stored_key, stored_attribute) AS (
    SELECT 'model', model_id, dim_model_key, model_category FROM gold_model
    UNION ALL SELECT 'branch', branch_id, dim_branch_key, branch_name FROM gold_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name FROM gold_dealer
    UNION ALL SELECT 'date', date_id, dim_date_key, NULL FROM gold_date
)
SELECT dimension, member_id, attribute, stored_key, stored_attribute,
    CASE
        WHEN stored_key IS NULL THEN 'new'
        WHEN attribute IS NOT DISTINCT FROM stored_attribute THEN 'same'
        ELSE 'changed'
    END AS status
FROM pairs LEFT JOIN stored USING (dimension, member_id)
