WITH keyed AS (
-- include plans/sql/keyed_sales.sql
), totals AS (
    SELECT sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
        dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key
    FROM keyed
    GROUP BY ALL
)
SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit,
    dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key,
    CASE WHEN EXISTS (
        FROM gold_fact f
        WHERE f.dim_model_key IS NOT DISTINCT FROM t.dim_model_key
            AND f.dim_branch_key IS NOT DISTINCT FROM t.dim_branch_key
            AND f.dim_dealer_key IS NOT DISTINCT FROM t.dim_dealer_key
            AND f.dim_date_key IS NOT DISTINCT FROM t.dim_date_key
    ) THEN 'updated' ELSE 'inserted' END AS outcome
FROM totals t
UNION ALL
SELECT f.*, 'kept'
FROM gold_fact f ANTI JOIN totals t
    ON f.dim_model_key IS NOT DISTINCT FROM t.dim_model_key
    AND f.dim_branch_key IS NOT DISTINCT FROM t.dim_branch_key
    AND f.dim_dealer_key IS NOT DISTINCT FROM t.dim_dealer_key
    AND f.dim_date_key IS NOT DISTINCT FROM t.dim_date_key
