WITH keyed AS (
-- include plans/sql/keyed_sales.sql
), offers AS (
    SELECT dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key,
        count(*) AS sales, first(revenue) AS new_revenue, first(units_sold) AS new_units
    FROM keyed
    GROUP BY ALL
)
SELECT if(sales = 1, new_revenue, revenue) AS revenue,
    if(sales = 1, new_units, units_sold) AS units_sold,
    if(sales = 1, new_revenue / nullif(new_units, 0), rev_per_unit) AS rev_per_unit,
    dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key,
    CASE WHEN sales = 1 THEN 'updated' WHEN sales > 1 THEN 'conflict' ELSE 'kept' END AS outcome
FROM gold_fact LEFT JOIN offers USING (dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key)
UNION ALL
SELECT revenue, units_sold, revenue / nullif(units_sold, 0),
    dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key, 'inserted'
FROM keyed ANTI JOIN gold_fact USING (dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key)
