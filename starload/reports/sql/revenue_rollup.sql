SELECT (3 - grouping(sale_year) - grouping(sale_month) - grouping(model_category))::INTEGER AS depth,
    sale_year, sale_month, model_category, count(*) AS row_count,
    count(DISTINCT dealer_id) AS dealers,
    sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM (SELECT *, split_part(model_id, '-', 1) AS model_category FROM source_cars)
GROUP BY ROLLUP (sale_year, sale_month, model_category)
HAVING count(*) > 0
