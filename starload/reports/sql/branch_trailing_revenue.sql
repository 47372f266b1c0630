WITH daily AS (
    SELECT branch_id, date_id, try_cast(date_id[3:] AS INTEGER) AS number,
        sum(coalesce(revenue, 0))::BIGINT AS day_revenue
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}') AND branch_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.branch_id, d.date_id, d.day_revenue, sum(e.day_revenue)::BIGINT AS trailing_revenue,
    count(*)::INTEGER AS active_days
FROM daily d JOIN daily e ON e.branch_id = d.branch_id AND d.number - e.number BETWEEN 0 AND 27
GROUP BY ALL
