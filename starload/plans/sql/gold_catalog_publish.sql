WITH published(table_name, row_count, distinct_rows, column_names) AS (
    SELECT 'gold.dim_model', count(*), count(DISTINCT gold_model),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE gold_model))
    FROM gold_model
    UNION ALL
    SELECT 'gold.dim_branch', count(*), count(DISTINCT gold_branch),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE gold_branch))
    FROM gold_branch
    UNION ALL
    SELECT 'gold.dim_dealer', count(*), count(DISTINCT gold_dealer),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE gold_dealer))
    FROM gold_dealer
    UNION ALL
    SELECT 'gold.dim_date', count(*), count(DISTINCT gold_date),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE gold_date))
    FROM gold_date
    UNION ALL
    SELECT 'gold.factsales', count(*), count(DISTINCT gold_fact),
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE gold_fact))
    FROM gold_fact
)
SELECT table_name, row_count AS rows_by_name, row_count AS rows_by_path, distinct_rows, column_names
FROM published
