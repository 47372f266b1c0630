WITH totals AS (
    SELECT branch_id, model_id, sum(units_sold)::BIGINT AS total_units
    FROM gold_fact JOIN gold_branch USING (dim_branch_key) JOIN gold_model USING (dim_model_key)
    WHERE branch_id IS NOT NULL AND model_id IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY ALL
)
SELECT branch_id,
    (row_number() OVER (PARTITION BY branch_id ORDER BY total_units DESC, model_id))::INTEGER AS place,
    model_id, total_units
FROM totals
QUALIFY place <= 3
