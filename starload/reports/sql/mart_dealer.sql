WITH totals AS (
    SELECT dealer_id, count(*) AS fact_rows,
        sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM gold_fact LEFT JOIN gold_dealer USING (dim_dealer_key)
    GROUP BY dealer_id
), names AS (
    SELECT dealer_id, first(dealer_name ORDER BY dim_dealer_key) AS dealer_name
    FROM gold_dealer
    GROUP BY dealer_id
)
SELECT dealer_id, dealer_name, revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit,
    sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST, dealer_id NULLS LAST)
        / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM totals LEFT JOIN names USING (dealer_id)
