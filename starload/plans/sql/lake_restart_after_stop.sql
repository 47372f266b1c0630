WITH dated AS (
    SELECT *,
        CASE
            WHEN inserted_at < TIMESTAMP '2023-01-01' THEN 1
            WHEN inserted_at < TIMESTAMP '2024-01-01' THEN 2
            ELSE 3
        END AS run_no
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
)
SELECT date_id, run_no, count(*) AS bronze_rows,
    count(DISTINCT (model_id, branch_id, dealer_id)) AS fact_rows,
    sum(revenue)::BIGINT AS revenue, sum(units_sold)::BIGINT AS units_sold
FROM dated d
WHERE date_id > (SELECT coalesce(max(date_id), 'DT00000') FROM dated e WHERE e.run_no < d.run_no)
GROUP BY date_id, run_no
