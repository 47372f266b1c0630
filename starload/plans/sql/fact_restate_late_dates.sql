WITH touched AS (
    SELECT *
    FROM gold_date
    WHERE date_id IN (SELECT date_id FROM source_cars WHERE inserted_at >= TIMESTAMP '2024-07-01')
), sales AS (
    SELECT * FROM source_cars SEMI JOIN touched USING (date_id)
), keyed AS (
    SELECT revenue, units_sold,
        (SELECT min(dim_model_key) FROM gold_model g WHERE g.model_id = s.model_id) AS dim_model_key,
        (SELECT min(dim_branch_key) FROM gold_branch g WHERE g.branch_id = s.branch_id) AS dim_branch_key,
        (SELECT min(dim_dealer_key) FROM gold_dealer g WHERE g.dealer_id = s.dealer_id) AS dim_dealer_key,
        (SELECT min(dim_date_key) FROM gold_date g WHERE g.date_id = s.date_id) AS dim_date_key
    FROM sales s
), totals AS (
    SELECT sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold,
        dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key
    FROM keyed
    GROUP BY ALL
)
SELECT revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit,
    dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key, true AS restated
FROM totals
UNION ALL
SELECT *, false FROM gold_fact ANTI JOIN touched USING (dim_date_key)
