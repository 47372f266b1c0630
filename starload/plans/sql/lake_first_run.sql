WITH extracted AS (
    SELECT * FROM source_cars WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND date_id > 'DT00000'
), branches AS (
    SELECT branch_id,
        first(branch_name ORDER BY date_id DESC NULLS LAST, branch_name DESC)
            FILTER (branch_name IS NOT NULL) AS branch_name
    FROM extracted GROUP BY branch_id
), dealers AS (
    SELECT dealer_id,
        first(dealer_name ORDER BY date_id DESC NULLS LAST, dealer_name DESC)
            FILTER (dealer_name IS NOT NULL) AS dealer_name
    FROM extracted GROUP BY dealer_id
), totals AS (
    SELECT model_id, branch_id, dealer_id, date_id,
        sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM extracted GROUP BY ALL
)
SELECT model_id, branch_id, dealer_id, date_id, split_part(model_id, '-', 1) AS model_category,
    branch_name, dealer_name, revenue, units_sold, revenue / nullif(units_sold, 0) AS rev_per_unit,
    if(model_id IS NULL, NULL, dense_rank() OVER (ORDER BY model_id)) AS dim_model_key,
    if(branch_id IS NULL, NULL, dense_rank() OVER (ORDER BY branch_id)) AS dim_branch_key,
    if(dealer_id IS NULL, NULL, dense_rank() OVER (ORDER BY dealer_id)) AS dim_dealer_key,
    if(date_id IS NULL, NULL, dense_rank() OVER (ORDER BY date_id)) AS dim_date_key
FROM totals LEFT JOIN branches USING (branch_id) LEFT JOIN dealers USING (dealer_id)
