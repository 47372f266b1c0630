SELECT column_name, member_id, count(*) AS estimated_rows
FROM source_cars UNPIVOT (member_id FOR column_name IN (branch_id, dealer_id, model_id))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM source_cars)
