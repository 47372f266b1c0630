WITH cleansed AS (
    SELECT nullif(trim(COLUMNS('(branch|dealer|model|date)_id|_name'), E' \t\r\n' || chr(160)), ''),
        revenue, units_sold, sale_day, sale_month, sale_year
    FROM bronze_cars
)
SELECT branch_id, dealer_id, model_id, revenue, units_sold, date_id, sale_day, sale_month,
    sale_year, branch_name, dealer_name, product_name,
    split_part(model_id, '-', 1) AS model_category,
    revenue / nullif(units_sold, 0) AS rev_per_unit,
    CASE
        WHEN branch_id IS NULL THEN 'branch_id'
        WHEN dealer_id IS NULL THEN 'dealer_id'
        WHEN model_id IS NULL THEN 'model_id'
        WHEN date_id IS NULL THEN 'date_id'
    END AS missing_id
FROM cleansed
