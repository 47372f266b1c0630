WITH priced AS (
    SELECT model_id, branch_id, dealer_id, date_id, revenue, units_sold,
        revenue / units_sold AS rev_per_unit
    FROM source_cars
    WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
), medians AS (
    SELECT model_id, list(rev_per_unit ORDER BY rev_per_unit)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY model_id
)
SELECT *
FROM priced JOIN medians USING (model_id)
WHERE rev_per_unit > 5 * median_price OR median_price > 5 * rev_per_unit
