WITH daily AS (
    SELECT customer_id, date_id, split_part(model_id, '-', 1) AS category
    FROM customer_sales
    WHERE customer_id IS NOT NULL AND model_id IS NOT NULL AND units_sold > 0
        AND regexp_full_match(date_id, 'DT[0-9]{5}')
    GROUP BY customer_id, date_id, category
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, date_id ORDER BY sum(units_sold) DESC, category) = 1
)
SELECT earlier.category AS from_category, later.category AS to_category, count(*) AS repurchases,
    count(DISTINCT earlier.customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.category) AS share
FROM daily earlier
    ASOF JOIN daily later ON earlier.customer_id = later.customer_id AND earlier.date_id < later.date_id
GROUP BY earlier.category, later.category
