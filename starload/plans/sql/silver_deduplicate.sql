SELECT * EXCLUDE (source_system, inserted_at),
    split_part(model_id, '-', 1) AS model_category,
    revenue / nullif(units_sold, 0) AS rev_per_unit,
    first(source_system ORDER BY inserted_at, source_system NULLS LAST) AS source_system,
    min(inserted_at) AS inserted_at,
    count(*) AS copies
FROM source_cars
GROUP BY ALL
