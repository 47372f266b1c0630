WITH totals AS (
    SELECT branch_id, count(*) AS fact_rows,
        sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM gold_fact LEFT JOIN gold_branch USING (dim_branch_key)
    GROUP BY branch_id
), names AS (
    SELECT branch_id, first(branch_name ORDER BY dim_branch_key) AS branch_name
    FROM gold_branch
    GROUP BY branch_id
)
SELECT branch_id, branch_name, fact_rows, revenue, units_sold,
    revenue / nullif(units_sold, 0) AS rev_per_unit,
    if(revenue IS NULL, NULL, rank() OVER (ORDER BY revenue DESC NULLS LAST)) AS revenue_rank
FROM totals LEFT JOIN names USING (branch_id)
