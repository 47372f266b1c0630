WITH keyed AS (
-- include plans/sql/keyed_sales.sql
), written AS (
    SELECT sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
        sum(revenue)::BIGINT / nullif(sum(units_sold)::BIGINT, 0) AS rev_per_unit,
        dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key
    FROM keyed
    GROUP BY ALL
), replaced AS (
    SELECT f.*
    FROM gold_fact f SEMI JOIN written w
        ON f.dim_model_key IS NOT DISTINCT FROM w.dim_model_key
        AND f.dim_branch_key IS NOT DISTINCT FROM w.dim_branch_key
        AND f.dim_dealer_key IS NOT DISTINCT FROM w.dim_dealer_key
        AND f.dim_date_key IS NOT DISTINCT FROM w.dim_date_key
), changes AS (
    SELECT *, 'added' AS change FROM (FROM written EXCEPT ALL FROM replaced)
    UNION ALL SELECT *, 'removed' FROM (FROM replaced EXCEPT ALL FROM written)
)
SELECT *, count(*) AS copies FROM changes GROUP BY ALL
