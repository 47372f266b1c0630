WITH totals AS (
    SELECT model_category, count(DISTINCT model_id) AS models_sold,
        sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM gold_fact LEFT JOIN gold_model USING (dim_model_key)
    GROUP BY model_category
)
SELECT *, revenue / nullif(units_sold, 0) AS rev_per_unit,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM totals
