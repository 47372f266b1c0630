WITH stored(dimension, member_id, stored_key, stored_attribute) AS (
    SELECT 'model', model_id, dim_model_key, model_category FROM gold_model
    UNION ALL SELECT 'branch', branch_id, dim_branch_key, branch_name FROM gold_branch
    UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name FROM gold_dealer
    UNION ALL SELECT 'date', date_id, dim_date_key, NULL FROM gold_date
), held(dimension, stored_key) AS (
    SELECT 'model', dim_model_key FROM gold_fact
    UNION ALL SELECT 'branch', dim_branch_key FROM gold_fact
    UNION ALL SELECT 'dealer', dim_dealer_key FROM gold_fact
    UNION ALL SELECT 'date', dim_date_key FROM gold_fact
), doubled AS (
    SELECT dimension FROM stored WHERE member_id IS NOT NULL
    GROUP BY dimension, member_id HAVING count(*) > 1
), unused AS (
    SELECT * FROM stored ANTI JOIN held USING (dimension, stored_key)
), unmatched AS (
    SELECT * FROM held ANTI JOIN stored USING (dimension, stored_key)
)
SELECT name AS dimension,
    (SELECT count(*) FROM stored s WHERE s.dimension = name) AS member_rows,
    (SELECT max(stored_key) FROM stored s WHERE s.dimension = name) AS max_key,
    (SELECT count(*) - count(member_id) FROM stored s WHERE s.dimension = name) AS null_id_rows,
    (SELECT count(*) FROM doubled d WHERE d.dimension = name) AS repeated_ids,
    (SELECT count(*) FROM unused u WHERE u.dimension = name) AS unused_keys,
    (SELECT count(*) - count(stored_key) FROM unmatched u WHERE u.dimension = name) AS fact_null_rows,
    (SELECT count(stored_key) FROM unmatched u WHERE u.dimension = name) AS fact_orphan_rows
FROM (VALUES ('model'), ('branch'), ('dealer'), ('date')) dimensions(name)
