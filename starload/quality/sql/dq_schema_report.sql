WITH sale(column_name, expected_type) AS (
    VALUES ('branch_id', 'string'), ('dealer_id', 'string'), ('model_id', 'string'),
        ('revenue', 'bigint'), ('units_sold', 'bigint'), ('date_id', 'string'),
        ('sale_day', 'int'), ('sale_month', 'int'), ('sale_year', 'int'),
        ('branch_name', 'string'), ('dealer_name', 'string'), ('product_name', 'string')
), expected AS (
    SELECT 'mapping' AS check_name, * FROM sale
    UNION ALL
    SELECT 'definition', column_name, if(column_name = 'units_sold', 'int', expected_type)
    FROM sale WHERE column_name NOT IN ('sale_day', 'sale_month', 'sale_year')
    UNION ALL SELECT 'silver', * FROM sale
    UNION ALL VALUES ('silver', 'model_category', 'string'), ('silver', 'rev_per_unit', 'double')
), described AS (
    SELECT unnest(['mapping', 'definition']) AS check_name, * FROM (DESCRIBE source_cars)
    UNION ALL SELECT 'silver', * FROM (DESCRIBE bronze_cars)
)
SELECT check_name, column_name, expected_type,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS actual_type,
    CASE
        WHEN actual_type IS NULL THEN 'missing'
        WHEN expected_type IS NULL THEN 'unexpected'
        WHEN actual_type = expected_type THEN 'ok'
        ELSE 'wrong_type'
    END AS status
FROM expected FULL JOIN described USING (check_name, column_name)
