WITH seen AS (
    SELECT *, CASE WHEN inserted_at < TIMESTAMP '2024-07-01' THEN 1
        WHEN inserted_at < TIMESTAMP '2024-12-01' THEN 2 ELSE 3 END AS first_run
    FROM source_cars
    WHERE regexp_full_match(date_id, 'DT[0-9]{5}')
), extracted AS (
    SELECT *
    FROM seen
    WHERE date_id > coalesce(
        (SELECT max(date_id) FROM seen earlier WHERE earlier.first_run < seen.first_run), 'DT00000')
), runs AS (
    SELECT run_no, sum(revenue)::BIGINT AS revenue, [
        count(date_id), count(DISTINCT model_id), count(DISTINCT branch_id),
        count(DISTINCT dealer_id), count(DISTINCT date_id),
        count(DISTINCT (model_id, branch_id, dealer_id, date_id)) FILTER (date_id IS NOT NULL)
    ] AS counts
    FROM (VALUES (1), (2), (3)) AS numbers(run_no) LEFT JOIN extracted ON first_run <= run_no
    GROUP BY run_no
), readings AS (
    SELECT run_no, unnest(counts) AS held, unnest([revenue, NULL, NULL, NULL, NULL, revenue]) AS total,
        unnest([
            'silver.sales', 'gold.dim_model', 'gold.dim_branch', 'gold.dim_dealer', 'gold.dim_date',
            'gold.factsales'
        ]) AS table_name
    FROM runs
)
SELECT run_no, table_name, held AS rows_by_name, held AS rows_by_path,
    total AS revenue_by_name, total AS revenue_by_path
FROM readings
