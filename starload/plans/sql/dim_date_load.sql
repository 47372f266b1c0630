WITH members AS (SELECT DISTINCT date_id FROM bronze_cars WHERE date_id IS NOT NULL)
SELECT dim_date_key, date_id, dim_date_key AS stored_key, 'unchanged' AS outcome
FROM gold_date
UNION ALL
SELECT (SELECT coalesce(max(dim_date_key), 0) FROM gold_date) + row_number() OVER (ORDER BY date_id),
    date_id, NULL, 'inserted'
FROM members ANTI JOIN gold_date USING (date_id)
