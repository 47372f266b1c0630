SELECT * EXCLUDE (batch_id),
    split_part(model_id, '-', 1) AS model_category,
    revenue / nullif(units_sold, 0) AS rev_per_unit
FROM bronze_cars
