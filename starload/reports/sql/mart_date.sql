WITH totals AS (
    SELECT date_id, count(*) AS fact_rows,
        sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM gold_fact LEFT JOIN gold_date USING (dim_date_key)
    GROUP BY date_id
)
SELECT *,
    if(date_id IS NULL, NULL, sum(revenue) OVER (ORDER BY date_id NULLS LAST))::BIGINT
        AS running_revenue
FROM totals
