WITH arrivals AS (
    SELECT source_system, revenue, inserted_at::DATE AS arrival,
        try_cast(date_id[3:] AS INTEGER) AS number
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
), days AS (
    SELECT arrival, max(number) AS newest FROM arrivals GROUP BY arrival
), marks AS (
    SELECT arrival, (SELECT max(newest) FROM days e WHERE e.arrival < d.arrival) AS mark FROM days d
)
SELECT source_system, date_trunc('month', arrival)::DATE AS arrival_month, count(*) AS row_count,
    count(*) FILTER (number <= mark) AS late_rows,
    coalesce(sum(revenue) FILTER (number <= mark), 0)::BIGINT AS late_revenue,
    max(mark - number + 1) FILTER (number <= mark) AS max_lookback
FROM arrivals JOIN marks USING (arrival)
GROUP BY ALL
