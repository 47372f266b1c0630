WITH monthly AS (
    SELECT split_part(model_id, '-', 1) AS model_category, sale_year, sale_month,
        12 * sale_year::BIGINT + sale_month AS month_no, sum(revenue)::BIGINT AS revenue
    FROM source_cars
    WHERE sale_year BETWEEN 1900 AND 2100 AND sale_month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT m.model_category, m.sale_year, m.sale_month, m.revenue,
    m.revenue / p.revenue AS month_ratio, m.revenue / y.revenue AS year_ratio
FROM monthly m
LEFT JOIN monthly p ON p.model_category IS NOT DISTINCT FROM m.model_category
    AND p.month_no = m.month_no - 1 AND p.revenue > 0
LEFT JOIN monthly y ON y.model_category IS NOT DISTINCT FROM m.model_category
    AND y.month_no = m.month_no - 12 AND y.revenue > 0
