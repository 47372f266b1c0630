WITH pairs(dimension, member_id, name) AS (
    SELECT 'branch', branch_id, branch_name FROM bronze_cars
    UNION ALL SELECT 'dealer', dealer_id, dealer_name FROM bronze_cars
    UNION ALL SELECT 'model', model_id, product_name FROM bronze_cars
), counted AS (
    SELECT *, count(*) AS uses FROM pairs WHERE member_id || name IS NOT NULL GROUP BY ALL
)
SELECT dimension, member_id, count(*) AS name_count, sum(uses)::BIGINT AS row_count,
    first(name ORDER BY uses DESC, name) AS top_name, max(uses) AS top_rows
FROM counted
GROUP BY ALL
HAVING count(*) >= 2
