WITH counted AS (
    SELECT 'source_cars' AS table_name, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM source_cars
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_cars' AS table_name, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM bronze_cars
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_fact' AS table_name, *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM gold_fact
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[2] - counts[3] AS blank_count
FROM counted
