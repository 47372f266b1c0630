WITH monthly AS (
    SELECT source_system AS channel, sale_year, sale_month,
        count(*) FILTER (bought) AS purchases,
        count(*) FILTER (units_sold < 0) AS "returns",
        coalesce(sum(units_sold) FILTER (bought), 0)::BIGINT AS units_bought,
        coalesce(sum(revenue) FILTER (bought), 0)::BIGINT AS amount_spent,
        avg(units_sold) FILTER (bought) AS units_per_purchase,
        sum(revenue) FILTER (bought) / sum(units_sold) FILTER (bought) AS price_per_unit,
        avg((units_sold > 1)::INTEGER) FILTER (bought) AS multi_vehicle_share
    FROM (SELECT *, revenue > 0 AND units_sold > 0 AS bought FROM source_cars)
    WHERE sale_year BETWEEN 1900 AND 2100 AND sale_month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT m.*, m."returns" / nullif(m.purchases, 0) AS return_rate,
    m.purchases / nullif(sum(m.purchases) OVER (PARTITION BY m.sale_year, m.sale_month), 0)
        AS channel_share,
    m.purchases / nullif(y.purchases, 0) AS year_ratio
FROM monthly m
LEFT JOIN monthly y ON y.channel IS NOT DISTINCT FROM m.channel
    AND y.sale_year = m.sale_year - 1 AND y.sale_month = m.sale_month
