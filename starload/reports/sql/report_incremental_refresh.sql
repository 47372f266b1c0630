WITH remaining AS (
    SELECT * FROM bronze_cars QUALIFY batch_id = max(batch_id) OVER (PARTITION BY date_id)
)
SELECT sale_year, branch_id, count(*) AS row_count, sum(units_sold)::BIGINT AS total_units
FROM remaining
GROUP BY ALL
