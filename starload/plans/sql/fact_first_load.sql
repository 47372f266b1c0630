WITH keyed AS (
-- include plans/sql/keyed_sales.sql
)
SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit,
    dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key
FROM keyed
