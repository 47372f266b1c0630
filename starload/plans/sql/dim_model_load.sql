WITH members AS (
    SELECT model_id,
        any_value(split_part(model_id, '-', 1)) AS model_category
    FROM bronze_cars
    WHERE model_id IS NOT NULL
    GROUP BY model_id
)
SELECT dim_model_key, g.model_id,
    CASE WHEN m.model_id IS NULL THEN g.model_category ELSE m.model_category END AS model_category,
    dim_model_key AS stored_key,
    CASE WHEN m.model_id IS NOT NULL AND m.model_category IS DISTINCT FROM g.model_category
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM gold_model g LEFT JOIN members m ON g.model_id = m.model_id
UNION ALL
SELECT (SELECT coalesce(max(dim_model_key), 0) FROM gold_model)
        + row_number() OVER (ORDER BY model_id),
    model_id, model_category, NULL, 'inserted'
FROM members ANTI JOIN gold_model USING (model_id)
