SELECT *
FROM bronze_cars
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY date_id)
