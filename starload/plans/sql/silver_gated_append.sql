WITH batches AS (
    SELECT batch_id, count(*) AS row_count,
        count(*) - count(branch_id || dealer_id || model_id || date_id) AS null_id_rows,
        count(*) - count(DISTINCT bronze_cars) AS surplus_rows
    FROM bronze_cars
    GROUP BY batch_id
)
SELECT *, 20 * null_id_rows <= row_count AND 20 * surplus_rows <= row_count AS published,
    CASE WHEN published THEN row_count ELSE 0 END AS silver_rows
FROM batches
