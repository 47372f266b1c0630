WITH tallies AS (
    SELECT date_id,
        CASE WHEN sale_year BETWEEN 1900 AND 2100
            THEN try(make_date(sale_year, sale_month, sale_day)) END AS voted,
        count(*) AS votes
    FROM bronze_cars
    WHERE date_id IS NOT NULL
    GROUP BY ALL
)
SELECT date_id,
    first(voted ORDER BY votes DESC, voted) FILTER (voted IS NOT NULL) AS calendar_date,
    count(voted) AS distinct_dates,
    sum(votes)::BIGINT AS row_count,
    coalesce(max(votes) FILTER (voted IS NOT NULL), 0) AS agreeing_rows
FROM tallies
GROUP BY date_id
